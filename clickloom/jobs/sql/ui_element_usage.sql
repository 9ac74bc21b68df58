SELECT
    app_id,
    element ->> '$.name' AS name,
    if(json_type(element, '$.action') = 'VARCHAR', element ->> '$.action', NULL) AS action,
    count(DISTINCT [event_id]) AS event_count,
    count(DISTINCT nullif(domain_userid, '')) AS visitors,
    count(DISTINCT source_relation) AS relations
FROM (SELECT *, unnest(json_extract(ui_data, '$[*]')) AS element FROM final_events)
WHERE json_type(element, '$.name') = 'VARCHAR'
GROUP BY ALL
