SELECT
    event_id, source_relation, ui_data ->> '$[0].action' AS action, ui_data ->> '$[0].name' AS name,
    ui_data AS full_data
FROM final_events
WHERE ui_data IS NOT NULL
ORDER BY source_relation, event_id NULLS LAST
LIMIT 10
