SELECT
    event_id,
    concat_ws(
        ',',
        if(count(DISTINCT domain_userid) > 1, 'domain_userid', NULL),
        if(count(DISTINCT event_name) > 1, 'event_name', NULL),
        if(count(DISTINCT page_url) > 1, 'page_url', NULL),
        if(count(DISTINCT user_id) > 1, 'user_id', NULL),
        if(count(DISTINCT user_ipaddress) > 1, 'user_ipaddress', NULL)
    ) AS conflicting_fields,
    count(DISTINCT (source_relation, load_id)) AS copies,
    count(DISTINCT source_relation) AS relations,
    min(collector_tstamp) AS first_received,
    max(collector_tstamp) AS last_received
FROM base_rows
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING conflicting_fields <> ''
