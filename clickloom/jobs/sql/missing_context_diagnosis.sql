WITH lacking AS (
    SELECT source_relation, 'ui_element' AS context_type, any_ui_data AS possible FROM final_events
    WHERE ui_data IS NULL
    UNION ALL
    SELECT source_relation, 'email_list', any_email_data FROM final_events WHERE email_data IS NULL
),
own_rules AS (
    SELECT
        relation AS source_relation,
        context_type,
        count(*) FILTER (is_active) AS active,
        count(*) FILTER (is_active AND kind = 'conditional') AS conditions
    FROM context_rules
    GROUP BY ALL
)
SELECT
    source_relation,
    context_type,
    CASE
        WHEN active IS NULL THEN 'no_rule'
        WHEN active = 0 THEN 'inactive'
        WHEN possible IS NOT NULL THEN 'ignored_rule'
        WHEN conditions > 0 THEN 'condition_failed'
        ELSE 'null_payload'
    END AS reason,
    count(*) AS event_count
FROM lacking LEFT JOIN own_rules USING (source_relation, context_type)
GROUP BY ALL
