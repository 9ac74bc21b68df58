WITH entries AS (
    SELECT domain_userid, mkt_medium, derived_tstamp AS entered FROM timed_events
    WHERE event = 'page_view'
    QUALIFY row_number() OVER (PARTITION BY domain_userid ORDER BY derived_tstamp, event_id NULLS LAST) = 1
),
journeys AS (
    SELECT
        entries.mkt_medium,
        min(derived_tstamp) FILTER (event_name IN ('link_click', 'button_click') AND derived_tstamp > entered) AS click,
        max(derived_tstamp) FILTER (event_name = 'sign_up') AS last_sign_up
    FROM entries JOIN timed_events USING (domain_userid)
    GROUP BY domain_userid, entries.mkt_medium
)
SELECT mkt_medium, count(*) AS viewed, count(click) AS clicked, count(*) FILTER (last_sign_up > click) AS signed_up
FROM journeys
GROUP BY mkt_medium
