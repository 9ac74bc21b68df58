SELECT
    derived_tstamp::DATE AS event_date,
    count(*) AS daily_events,
    count(DISTINCT source_relation) AS unique_sources_per_day,
    count(*) - count(event_id) AS null_event_ids
FROM classified
WHERE derived_tstamp >= TIMESTAMP '2025-01-02'
GROUP BY event_date
ORDER BY event_date DESC
LIMIT 30
