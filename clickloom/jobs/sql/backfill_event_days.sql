WITH candidates AS (
    SELECT *, coalesce(derived_tstamp >= '2024-12-18' AND derived_tstamp < '2025-01-01', false) AS backfilled
    FROM enriched WHERE included
),
starting AS (
    SELECT * FROM candidates WHERE collector_tstamp < '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY precedence, load_id) = 1
)
SELECT
    event_id, source_relation, collector_tstamp, derived_tstamp, app_id, event_name, event,
    contexts_com_example_ui_element_1, backfilled
FROM (FROM starting WHERE NOT backfilled UNION ALL FROM candidates WHERE backfilled)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY backfilled DESC, precedence, load_id) = 1
