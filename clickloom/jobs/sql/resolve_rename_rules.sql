SELECT source_relation, count(*) AS base_rows, rule_id, source_pattern, priority, target_event
FROM base_rows JOIN winners USING (source_relation)
GROUP BY ALL
