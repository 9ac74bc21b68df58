WITH documented AS (
    SELECT lower(relation_name) AS relation, context_key, first(context_data ORDER BY entry_id) AS wanted
    FROM inline_contexts
    GROUP BY ALL
), compared AS (
    SELECT *, found IS DISTINCT FROM wanted AND EXISTS (
        FROM context_rules AS rule
        WHERE kind = 'conditional' AND is_active AND rule.relation = event.source_relation
            AND rule.context_type = event.context_type AND context_data = found
    ) AS by_condition
    FROM (
        SELECT
            source_relation,
            unnest(['ui_element', 'email_list']) AS context_type,
            unnest([ui_data, email_data]) AS found
        FROM final_events
    ) AS event
    LEFT JOIN documented ON relation = source_relation AND context_key = context_type || '_context'
    WHERE found IS NOT NULL OR wanted IS NOT NULL
)
SELECT
    source_relation,
    context_type,
    count(*) FILTER (found = wanted) AS matching_events,
    count(*) FILTER (by_condition) AS conditional_events,
    count(*) FILTER (found <> wanted AND NOT by_condition) AS differing_events,
    count(*) - count(found) AS missing_events,
    count(*) FILTER (wanted IS NULL AND NOT by_condition) AS undocumented_events,
    matching_events + conditional_events = count(*) AS accurate
FROM compared
GROUP BY source_relation, context_type
