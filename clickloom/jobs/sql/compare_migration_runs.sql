SELECT
    event_id,
    'contexts_com_example_' || context_type || '_1' AS column_name,
    source_relation,
    coalesce('[{"data":' || old_data || closing, '[]') AS old_value,
    coalesce('[{"data":' || new_data || closing, '[]') AS new_value
FROM (
    SELECT *, ',"schema":"iglu:com.example/' || context_type || '/jsonschema/1-0-0"}]' AS closing
    FROM (
        SELECT
            event_id,
            source_relation,
            unnest(['ui_element', 'email_list']) AS context_type,
            unnest([ui_data, email_data]) AS old_data,
            unnest([any_ui_data, any_email_data]) AS new_data
        FROM final_events
    )
)
WHERE event_id IS NOT NULL AND old_data IS DISTINCT FROM new_data
