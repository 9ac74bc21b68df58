SELECT
    derived_tstamp::DATE AS event_date,
    source_schema,
    count(*) AS event_count,
    count(DISTINCT source_relation) AS relations,
    min(derived_tstamp) AS earliest_event,
    max(derived_tstamp) AS latest_event
FROM classified
GROUP BY ALL
