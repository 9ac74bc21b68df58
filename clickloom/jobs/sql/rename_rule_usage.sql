WITH reach AS (
    SELECT
        rule_id,
        is_active,
        (
            SELECT count(*) FROM rule_matches
            WHERE rule_id = rules.rule_id AND source_relation IN (SELECT source_relation FROM base_rows)
        ) AS matched_relations,
        (
            SELECT count(DISTINCT source_relation) FROM copies WHERE included AND rename_rule_id = rules.rule_id
        ) AS won_relations,
        (SELECT count(*) FROM classified WHERE rename_rule_id = rules.rule_id) AS events
    FROM rename_rules AS rules
)
SELECT
    rule_id,
    CASE
        WHEN is_active IS NOT true THEN 'inactive'
        WHEN matched_relations = 0 THEN 'unmatched'
        WHEN won_relations = 0 THEN 'shadowed'
        ELSE 'used'
    END AS status,
    matched_relations,
    won_relations,
    events AS final_events
FROM reach
