SELECT * EXCLUDE (any_ui_data, any_email_data) REPLACE (
    coalesce(
        '[{"data":' || any_ui_data || ',"schema":"iglu:com.example/ui_element/jsonschema/1-0-0"}]', '[]'
    ) AS contexts_com_example_ui_element_1,
    coalesce(
        '[{"data":' || any_email_data || ',"schema":"iglu:com.example/email_list/jsonschema/1-0-0"}]', '[]'
    ) AS contexts_com_example_email_list_1
)
FROM (
    SELECT unnest(final_row), any_ui_data, any_email_data
    FROM migrated
    WHERE included
    QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY precedence, load_id) = 1
)
