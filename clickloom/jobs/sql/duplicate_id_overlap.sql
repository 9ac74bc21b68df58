WITH sightings AS (
    SELECT event_id, source_relation, count(DISTINCT load_id) AS loads FROM base_rows GROUP BY ALL
)
SELECT a.source_relation AS relation_a, b.source_relation AS relation_b, count(*) AS shared_ids
FROM sightings AS a JOIN sightings AS b USING (event_id)
WHERE a.source_relation < b.source_relation OR (a.source_relation = b.source_relation AND a.loads > 1)
GROUP BY ALL
