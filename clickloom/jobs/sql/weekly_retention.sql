WITH weeks AS (
    SELECT app_id, domain_userid, date_trunc('week', collector_tstamp)::DATE AS week
    FROM classified WHERE domain_userid <> ''
),
cohorts AS (
    SELECT
        app_id, domain_userid, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY app_id, min(week)) AS cohort_size
    FROM weeks
    GROUP BY app_id, domain_userid
)
SELECT
    app_id,
    cohort_week,
    ((week - cohort_week) // 7)::INT AS week_offset,
    count(DISTINCT domain_userid) AS active_visitors,
    cohort_size,
    active_visitors / cohort_size AS retention
FROM weeks JOIN cohorts USING (app_id, domain_userid)
GROUP BY app_id, cohort_week, week_offset, cohort_size
