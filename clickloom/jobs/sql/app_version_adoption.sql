WITH latest AS (
    SELECT
        app_id,
        date_trunc('week', collector_tstamp)::DATE AS week_start,
        mobile_application_data ->> '$.version' AS app_version
    FROM classified
    WHERE domain_userid <> '' AND app_version IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY app_id, week_start, domain_userid ORDER BY collector_tstamp DESC, app_version DESC
    )
)
SELECT *, count(*) AS devices, devices / sum(devices) OVER (PARTITION BY app_id, week_start) AS device_share
FROM latest
GROUP BY app_id, week_start, app_version
