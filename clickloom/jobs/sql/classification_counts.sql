SELECT source_relation, original_event_name, event, count(*) AS event_count
FROM classified
GROUP BY ALL
ORDER BY source_relation, original_event_name NULLS LAST
