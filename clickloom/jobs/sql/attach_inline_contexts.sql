WITH entries AS (
    SELECT
        lower(relation_name) AS source_relation,
        first(context_data ORDER BY entry_id) FILTER (context_key = 'ui_element_context') AS ui,
        first(context_data ORDER BY entry_id) FILTER (context_key = 'email_list_context') AS email
    FROM inline_contexts
    GROUP BY ALL
)
SELECT
    event_id,
    source_relation,
    coalesce(
        '[{"data":' || ui || ',"schema":"iglu:com.example/ui_element/jsonschema/1-0-0"}]', '[]'
    ) AS contexts_com_example_ui_element_1,
    coalesce(
        '[{"data":' || email || ',"schema":"iglu:com.example/email_list/jsonschema/1-0-0"}]', '[]'
    ) AS contexts_com_example_email_list_1
FROM classified LEFT JOIN entries USING (source_relation)
