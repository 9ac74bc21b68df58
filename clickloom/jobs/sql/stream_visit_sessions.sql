WITH marked AS (
    SELECT
        anonymous_id AS domain_userid,
        "timestamp" AS viewed,
        viewed > lag(viewed) OVER (PARTITION BY anonymous_id ORDER BY viewed) + INTERVAL 30 MINUTE AS opens
    FROM web_pages
    WHERE anonymous_id <> '' AND "timestamp" IS NOT NULL
)
SELECT domain_userid, min(viewed) AS visit_start, max(viewed) AS visit_end, count(*) AS page_rows
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY domain_userid ORDER BY viewed) AS visit FROM marked)
GROUP BY domain_userid, visit
