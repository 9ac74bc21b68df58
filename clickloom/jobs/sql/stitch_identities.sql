WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([a, b]) AS node, unnest([b, a]) AS neighbour
    FROM (SELECT unnest([anonymous_id, previous_id]) AS a, coalesce(user_id, userid, user_testing) AS b FROM raw_rows)
    WHERE a <> '' AND b <> ''
),
reached (identifier, smaller) AS (
    SELECT node, node FROM links GROUP BY node HAVING node <= min(neighbour)
    UNION
    SELECT neighbour, smaller FROM reached JOIN links ON node = identifier WHERE smaller < neighbour
)
SELECT identifier, min(smaller) AS person_id, count(*) OVER (PARTITION BY person_id) AS identifiers
FROM reached
GROUP BY identifier
