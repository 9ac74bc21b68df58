WITH views AS (SELECT * FROM timed_events WHERE event = 'page_view' AND page_urlpath IS NOT NULL),
assigned AS (
    SELECT views.event_id AS view_id, pings.derived_tstamp AS pinged
    FROM timed_events AS pings JOIN views USING (domain_userid, page_urlpath)
    WHERE pings.event = 'page_ping'
        AND pings.derived_tstamp BETWEEN views.derived_tstamp AND views.derived_tstamp + INTERVAL 30 MINUTE
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pings.event_id ORDER BY views.derived_tstamp DESC, views.event_id NULLS LAST
    )
)
SELECT
    event_id, domain_userid, page_urlpath, derived_tstamp,
    count(pinged) AS pings,
    coalesce(max(date_sub('second', derived_tstamp, pinged)), 0) AS engaged_seconds
FROM views LEFT JOIN assigned ON event_id IS NOT DISTINCT FROM view_id
GROUP BY ALL
