SELECT
    goal.event_id,
    touch.event_id AS touch_event_id,
    touch.derived_tstamp AS touch_tstamp,
    touch.mkt_source,
    touch.mkt_medium,
    touch.mkt_campaign
FROM classified AS goal
LEFT JOIN (SELECT * FROM timed_events WHERE event = 'page_view' AND mkt_source <> '') AS touch
    ON touch.domain_userid = goal.domain_userid
    AND touch.derived_tstamp BETWEEN goal.derived_tstamp - INTERVAL 30 DAY AND goal.derived_tstamp
WHERE goal.event_name = 'sign_up'
QUALIFY row_number() OVER (PARTITION BY goal.event_id ORDER BY touch.derived_tstamp DESC, touch.event_id NULLS LAST) = 1
