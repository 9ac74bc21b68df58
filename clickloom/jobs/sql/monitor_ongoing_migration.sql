WITH rebuilt AS (
    SELECT load_number, derived_tstamp::DATE AS event_date, source_relation, ui_data, email_data
    FROM enriched
    JOIN (VALUES (1, TIMESTAMP '2025-01-01'), (2, '2025-01-16'), (3, 'infinity')) AS loads(load_number, until)
        ON collector_tstamp < until
    WHERE included
    QUALIFY row_number() OVER (PARTITION BY load_number, event_id ORDER BY precedence, load_id) = 1
)
SELECT
    load_number, event_date, source_relation,
    count(*) FILTER (is_after) AS event_count,
    count(ui_data) FILTER (is_after) AS ui_contexts,
    count(email_data) FILTER (is_after) AS email_contexts,
    2 * event_count - count(*) AS event_change
FROM (
    SELECT *, true AS is_after FROM rebuilt
    UNION ALL
    SELECT * REPLACE (load_number + 1 AS load_number), false FROM rebuilt WHERE load_number < 3
)
GROUP BY load_number, event_date, source_relation
HAVING event_change <> 0 OR 2 * ui_contexts <> count(ui_data) OR 2 * email_contexts <> count(email_data)
