SELECT
    event_id, source_relation, collector_tstamp, derived_tstamp, app_id, event_name, event,
    contexts_com_example_ui_element_1,
    min(last_load) OVER (PARTITION BY event_id) AS first_load,
    last_load
FROM (
    SELECT *, 1 + (collector_tstamp >= '2025-01-01')::INT + (collector_tstamp >= '2025-01-16')::INT AS last_load
    FROM enriched WHERE included
)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY precedence, load_id) = 1
