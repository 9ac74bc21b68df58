WITH filled AS (
    SELECT DISTINCT id, source_relation AS relation, load_id AS copy, field_name
    FROM included_rows JOIN field_values USING (row_no)
)
SELECT source_relation, field_name, count(*) AS event_count
FROM (
    SELECT event_id, source_relation, field_name
    FROM classified JOIN filled ON event_id IS NOT DISTINCT FROM id
    GROUP BY ALL
    HAVING NOT bool_or(relation = source_relation AND copy = load_id)
)
GROUP BY ALL
