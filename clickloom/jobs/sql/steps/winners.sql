-- Every declared relation with its winning rule, if any, and the place of its copies among those of one id.
SELECT
    declared.*, rule_id, source_pattern, priority, target_event,
    row_number() OVER (ORDER BY coalesce(priority, 999999), source_pattern NULLS LAST, source_relation) AS precedence
FROM declared
LEFT JOIN (
    SELECT * FROM rule_matches
    WHERE is_active
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_relation ORDER BY coalesce(priority, 999999), source_pattern, rule_id
    )
) USING (source_relation)
