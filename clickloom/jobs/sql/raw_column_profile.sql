SELECT
    source_relation,
    column_name,
    relation_rows,
    count(*) AS filled_rows,
    count(*) FILTER (raw_value = '') AS empty_rows,
    min(received) AS first_seen,
    max(received) AS last_seen,
    column_name IN (SELECT raw_column FROM field_map) AS mapped
FROM (
    UNPIVOT (
        SELECT
            count(*) OVER (PARTITION BY source_relation) AS relation_rows,
            received_at AS received,
            COLUMNS(* EXCLUDE (load_id, table_schema, table_name))::VARCHAR
        FROM raw_rows
    ) ON COLUMNS(* EXCLUDE (source_relation, relation_rows, received)) INTO NAME column_name VALUE raw_value
)
GROUP BY source_relation, column_name, relation_rows
