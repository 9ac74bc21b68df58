SELECT source_schema, count(*) AS row_count, min(derived_tstamp) AS earliest_event, max(derived_tstamp) AS latest_event
FROM classified
GROUP BY source_schema
ORDER BY row_count DESC, source_schema
