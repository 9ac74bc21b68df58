WITH contests AS (
    SELECT source_relation, count(*) AS rules, count(DISTINCT [target_event]) FILTER (place = 1) AS best_names
    FROM (
        SELECT *, rank() OVER (PARTITION BY source_relation ORDER BY coalesce(priority, 999999)) AS place
        FROM rule_matches WHERE is_active
    )
    GROUP BY source_relation
)
SELECT
    source_relation,
    CASE WHEN rules IS NULL THEN 'no_rule' WHEN best_names > 1 THEN 'tie' ELSE 'overlap' END AS problem,
    coalesce(rules, 0) AS matching_rules,
    rule_id AS winning_rule_id,
    count(*) AS base_rows
FROM base_rows JOIN winners USING (source_relation) LEFT JOIN contests USING (source_relation)
WHERE rules IS DISTINCT FROM 1
GROUP BY ALL
