WITH revised_winners AS (
    SELECT source_relation, priority, source_pattern, target_event FROM rule_matches
    WHERE is_active IS NOT false
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_relation ORDER BY coalesce(priority, 999999), source_pattern, rule_id
    )
),
revised AS (
    SELECT event_id, source_relation AS new_relation, coalesce(target_event, event_name) AS new_event_name
    FROM base_rows LEFT JOIN revised_winners USING (source_relation)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id ORDER BY coalesce(priority, 999999), source_pattern NULLS LAST, source_relation, load_id
    )
)
SELECT
    classified.event_id,
    source_relation AS old_relation,
    new_relation,
    event_name AS old_event_name,
    new_event_name,
    event AS old_event,
    if(new_event_name IN ('page_view', 'page_ping'), new_event_name, 'unstruct') AS new_event
FROM classified JOIN revised ON classified.event_id IS NOT DISTINCT FROM revised.event_id
WHERE source_relation <> new_relation OR event_name IS DISTINCT FROM new_event_name
