SELECT
    'Production Migration' AS status,
    count(*) AS total_events,
    count(DISTINCT derived_tstamp::DATE) AS days_of_data,
    min(derived_tstamp) AS earliest_event,
    max(derived_tstamp) AS latest_event,
    count(DISTINCT source_relation) AS total_sources,
    TIMESTAMP '2025-02-01' AS check_time
FROM classified
