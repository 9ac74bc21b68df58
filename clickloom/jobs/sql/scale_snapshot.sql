SELECT
    'Current Scale' AS scale_level,
    coalesce(sum(events), 0)::BIGINT AS total_rows,
    count(*) AS unique_sources,
    TIMESTAMP '2025-02-01' AS measured_at
FROM (SELECT count(*) AS events FROM classified GROUP BY source_relation)
