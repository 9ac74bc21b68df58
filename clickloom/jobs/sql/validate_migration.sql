WITH findings AS (
    SELECT
        count(*) AS total_events,
        count(*) FILTER (event_id IS NULL) AS null_id,
        count(event_id) - count(DISTINCT event_id) AS repeated_id,
        count(*) FILTER (source_relation IS NULL) AS null_relation,
        count(*) FILTER (rename_rule_id IS NULL) AS unclassified,
        count(*) FILTER (
            (contexts_com_example_ui_element_1 ->> '$[0].schema') <> 'iglu:com.example/ui_element/jsonschema/1-0-0'
            OR (contexts_com_example_email_list_1 ->> '$[0].schema') <> 'iglu:com.example/email_list/jsonschema/1-0-0'
        ) AS foreign_schema,
        count(*) FILTER (ui_data IS NULL AND list_contains(ruled_types, 'ui_element')) AS missing_ui,
        count(*) FILTER (email_data IS NULL AND list_contains(ruled_types, 'email_list')) AS missing_email,
        count(ui_data) FILTER ((ui_data ->> '$[0].name') IS NULL) AS bad_ui,
        count(email_data) FILTER (
            try_cast(regexp_extract(email_data ->> '$[0].id', '^-?\d+$') AS INT) IS NULL
            OR (email_data ->> '$[0].name') IS NULL
        ) AS bad_email
    FROM final_events
    LEFT JOIN (SELECT relation, list(context_type) AS ruled_types FROM context_rules WHERE is_active GROUP BY relation)
        ON relation = source_relation
)
SELECT check_name, bad_events, total_events, bad_events = 0 AS passed
FROM (UNPIVOT findings ON COLUMNS(* EXCLUDE (total_events)) INTO NAME check_name VALUE bad_events)
