SELECT DISTINCT
    contexts_com_example_ui_element_1 ->> '$[0].schema' AS ui_schema,
    contexts_com_example_email_list_1 ->> '$[0].schema' AS email_schema
FROM final_events
WHERE coalesce(ui_data, email_data) IS NOT NULL
