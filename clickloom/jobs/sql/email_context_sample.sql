SELECT
    event_id,
    source_relation,
    try_cast(regexp_extract(email_data ->> '$[0].id', '^-?\d+$') AS INT) AS list_id,
    email_data ->> '$[0].name' AS list_name,
    email_data AS full_data
FROM final_events
WHERE email_data IS NOT NULL
ORDER BY source_relation, event_id NULLS LAST
LIMIT 10
