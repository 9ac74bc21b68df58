WITH calendar AS (
    SELECT source_schema, DATE '2024-12-01' + unnest(range(62))::INT AS event_date
    FROM (SELECT DISTINCT source_schema FROM classified)
),
counted AS (
    SELECT source_schema, event_date, count(source_relation) AS event_count
    FROM calendar
    LEFT JOIN (SELECT *, derived_tstamp::DATE AS event_date FROM classified) USING (source_schema, event_date)
    GROUP BY ALL
)
SELECT
    *,
    median(event_count) OVER (PARTITION BY source_schema) AS median_count,
    CASE
        WHEN event_count > 2 * median_count THEN 'spike' WHEN event_count < median_count / 2 THEN 'drop' ELSE 'normal'
    END AS verdict
FROM counted
