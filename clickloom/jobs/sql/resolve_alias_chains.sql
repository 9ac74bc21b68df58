WITH RECURSIVE pointers AS (
    SELECT previous_id, user_id FROM identity_calls
    WHERE previous_id <> '' AND user_id <> '' AND previous_id <> user_id
    QUALIFY row_number() OVER (PARTITION BY previous_id ORDER BY received_at DESC, load_id DESC) = 1
),
walks (path) AS (
    SELECT [previous_id, user_id] FROM pointers
    UNION ALL
    SELECT path || [user_id] FROM walks JOIN pointers ON previous_id = path[-1] WHERE NOT list_contains(path, user_id)
)
SELECT previous_id, path[-1] AS final_id, len(path)::INT - 1 AS hops, path IS NULL AS in_loop
FROM pointers
LEFT JOIN (SELECT path FROM walks WHERE path[-1] NOT IN (SELECT previous_id FROM pointers)) ON path[1] = previous_id
