SELECT
    count(*) AS total_rows,
    count(event_id) AS has_event_id,
    count(source_relation) AS has_source_relation,
    count(*) FILTER (event <> original_event_name) AS reclassified_events,
    count(ui_data) AS ui_context_events,
    count(email_data) AS email_context_events
FROM final_events
