WITH marked AS (
    SELECT
        *,
        coalesce(derived_tstamp > lag(derived_tstamp) OVER timeline + INTERVAL 30 MINUTE, true) AS opens
    FROM timed_events
    WINDOW timeline AS (PARTITION BY domain_userid ORDER BY derived_tstamp)
)
SELECT
    domain_userid,
    session_index,
    min(derived_tstamp) AS session_start,
    max(derived_tstamp) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (event = 'page_view') AS page_views,
    first(page_urlpath ORDER BY derived_tstamp, event_id NULLS LAST) AS landing_path
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY domain_userid ORDER BY derived_tstamp) AS session_index
    FROM marked
)
GROUP BY ALL
