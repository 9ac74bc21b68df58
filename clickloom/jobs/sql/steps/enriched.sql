-- Every copy with the data of its custom contexts and with its five context columns.
WITH payloads AS (
    SELECT
        source_relation, load_id,
        first(context_data ORDER BY kind, rule_id) FILTER (applies AND context_type = 'ui_element') AS ui_data,
        first(context_data ORDER BY kind, rule_id) FILTER (applies AND context_type = 'email_list') AS email_data,
        first(context_data ORDER BY kind, rule_id) FILTER (applies AND context_type = 'resource') AS fixed_resource,
        first(context_data ORDER BY kind, rule_id) FILTER (applies AND context_type = 'product') AS fixed_product,
        first(context_data ORDER BY kind, rule_id) FILTER (holds AND context_type = 'ui_element') AS any_ui_data,
        first(context_data ORDER BY kind, rule_id) FILTER (holds AND context_type = 'email_list') AS any_email_data
    FROM rule_tests
    WHERE context_data IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    coalesce(fixed_resource, CASE WHEN raw.resource_id IS NOT NULL THEN json_object(
        'resource_id', raw.resource_id,
        'resource_title', coalesce(trim(replace(resource_data ->> 'resource_title', '| Example', ''), ' '), '')
    )::VARCHAR END) AS resource,
    coalesce(
        '[{"data":' || nullif(mobile_context_data, '{}')
        || ',"schema":"iglu:org.example/mobile_context/jsonschema/1-0-3"}]', '[]'
    ) AS contexts_org_example_mobile_context_1,
    coalesce(
        '[{"data":' || nullif(mobile_application_data, '{}')
        || ',"schema":"iglu:org.example/application/jsonschema/1-0-0"}]', '[]'
    ) AS contexts_org_example_mobile_application_1,
    coalesce(
        '[{"data":' || ui_data || ',"schema":"iglu:com.example/ui_element/jsonschema/1-0-0"}]', '[]'
    ) AS contexts_com_example_ui_element_1,
    coalesce(
        '[{"data":' || email_data || ',"schema":"iglu:com.example/email_list/jsonschema/1-0-0"}]', '[]'
    ) AS contexts_com_example_email_list_1,
    coalesce(
        '[{"data":' || resource || ',"schema":"iglu:com.example/resource/jsonschema/1-0-0"}]', '[]'
    ) AS contexts_com_example_resource_1
FROM copies
LEFT JOIN payloads USING (source_relation, load_id)
