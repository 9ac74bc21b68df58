SELECT
    event_id, source_relation, collector_tstamp, derived_tstamp, app_id, event_name, event,
    contexts_com_example_ui_element_1,
    1 + (collector_tstamp >= '2025-01-01')::INT + (collector_tstamp >= '2025-01-16')::INT AS load_number
FROM enriched
WHERE included
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_number, precedence, load_id) = 1
