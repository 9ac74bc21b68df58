WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source_relation) AS relation_lines
    FROM (SELECT lower(table_schema || '.' || table_name) AS source_relation, line_id, line_text FROM export_lines)
    WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
),
typed AS (
    SELECT
        source_relation,
        lower(member.key) AS key_name,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS json_type,
        count(DISTINCT line_id) AS line_count,
        relation_lines
    FROM objects, json_each(line_text) AS member
    GROUP BY ALL
)
SELECT *, count(*) FILTER (json_type <> 'null') OVER (PARTITION BY source_relation, key_name) > 1 AS drifts FROM typed
