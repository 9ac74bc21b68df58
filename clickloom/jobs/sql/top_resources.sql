WITH uses AS (
    SELECT
        app_id, domain_userid, resource ->> '$.resource_id' AS resource_id,
        nullif(resource ->> '$.resource_title', '') AS title,
        count(title) OVER (PARTITION BY app_id, resource_id, title) AS title_uses
    FROM final_events
    WHERE (resource -> '$.resource_id') LIKE '"_%"'
)
SELECT
    app_id,
    row_number() OVER (PARTITION BY app_id ORDER BY count(*) DESC, resource_id)::INT AS place,
    resource_id,
    first(title ORDER BY title_uses DESC, title) AS resource_title,
    count(*) AS event_count,
    count(DISTINCT nullif(domain_userid, '')) AS visitors
FROM uses
GROUP BY app_id, resource_id
QUALIFY place <= 10
