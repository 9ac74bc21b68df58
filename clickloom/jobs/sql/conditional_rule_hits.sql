WITH trials AS (
    SELECT
        rule_id,
        source_relation,
        holds,
        applies AND context_data IS NOT NULL AS applied,
        rule_id = min(rule_id) FILTER (holds AND context_data IS NOT NULL)
            OVER (PARTITION BY event_id, context_type) AS documented
    FROM classified JOIN rule_tests USING (source_relation, load_id)
    WHERE kind = 'conditional'
)
SELECT
    rule_id,
    count(source_relation) AS relation_events,
    count(*) FILTER (holds) AS holding_events,
    count(*) FILTER (documented) AS documented_events,
    count(*) FILTER (applied) AS applied_events
FROM conditional_context_rules LEFT JOIN trials USING (rule_id)
WHERE is_active AND context_type IN ('ui_element', 'email_list')
GROUP BY rule_id
