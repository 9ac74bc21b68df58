SELECT
    list_id,
    signup_date,
    count(DISTINCT [event_id]) AS signups,
    sum(signups) OVER (PARTITION BY list_id ORDER BY signup_date)::BIGINT AS running_signups
FROM (
    SELECT
        event_id,
        collector_tstamp::DATE AS signup_date,
        try_cast(regexp_extract(unnest(json_extract_string(email_data, '$[*].id')), '^-?\d+$') AS INT) AS list_id
    FROM final_events
)
WHERE list_id IS NOT NULL
GROUP BY list_id, signup_date
