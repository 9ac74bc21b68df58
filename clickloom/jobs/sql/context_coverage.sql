SELECT
    source_schema AS source,
    count(*) AS total_events,
    count(ui_data) AS ui_contexts,
    count(email_data) AS email_contexts,
    ((20000 * ui_contexts + total_events) // (2 * total_events) * 0.01)::DECIMAL(5, 2) AS ui_context_pct
FROM final_events
GROUP BY source_schema
ORDER BY total_events DESC, source
