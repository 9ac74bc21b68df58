SELECT
    source_relation,
    silent_from,
    coalesce(resumed, TIMESTAMP '2025-02-01') AS silent_until,
    date_sub('hour', silent_from, silent_until) AS silent_hours,
    resumed IS NULL AS ongoing
FROM (
    SELECT
        source_relation,
        collector_tstamp AS silent_from,
        lead(collector_tstamp) OVER (PARTITION BY source_relation ORDER BY collector_tstamp) AS resumed
    FROM base_rows
)
WHERE silent_until > silent_from + INTERVAL 24 HOUR
