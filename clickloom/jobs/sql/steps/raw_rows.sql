-- Every row of the six raw tables, with its relation.
SELECT lower(table_schema || '.' || table_name) AS source_relation, *
FROM (
    FROM web_pages
    UNION ALL BY NAME FROM web_actions
    UNION ALL BY NAME FROM ios_events
    UNION ALL BY NAME FROM android_events
    UNION ALL BY NAME FROM server_events
    UNION ALL BY NAME FROM identity_calls
)
