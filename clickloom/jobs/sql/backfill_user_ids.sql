WITH sightings AS (
    SELECT domain_userid AS device, derived_tstamp AS seen, min(user_id) AS seen_user
    FROM timed_events WHERE user_id <> '' GROUP BY ALL
),
nearest AS (
    SELECT
        event_id,
        nullif(user_id, '') AS own,
        arg_max(seen_user, seen) FILTER (seen <= derived_tstamp) AS earlier,
        arg_min(seen_user, seen) FILTER (seen > derived_tstamp) AS later
    FROM classified LEFT JOIN sightings ON device = domain_userid
    GROUP BY ALL
)
SELECT event_id, coalesce(own, earlier, later) AS stitched_user_id, CASE
    WHEN own IS NOT NULL THEN 'own'
    WHEN earlier IS NOT NULL THEN 'earlier'
    WHEN later IS NOT NULL THEN 'later'
    ELSE 'none'
END AS origin
FROM nearest
