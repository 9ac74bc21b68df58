SELECT
    event_id,
    page_title,
    CASE WHEN fixed_resource IS NOT NULL THEN 'static' WHEN resource IS NULL THEN 'none' ELSE 'columns' END AS origin,
    contexts_com_example_resource_1
FROM final_events
