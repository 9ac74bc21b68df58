SELECT
    source_relation,
    if(included IS NULL, 'undeclared', 'no_rule') AS problem,
    count(*) AS row_count,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM raw_rows LEFT JOIN winners USING (source_relation)
WHERE included IS NOT false AND rule_id IS NULL
GROUP BY ALL
