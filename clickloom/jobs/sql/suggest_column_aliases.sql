WITH unmapped AS (
    SELECT column_name AS raw_column
    FROM (DESCRIBE SELECT * EXCLUDE (source_relation, load_id, table_schema, table_name) FROM raw_rows)
    EXCEPT SELECT raw_column FROM field_map
),
guesses AS (
    SELECT
        unmapped.raw_column,
        field_map.raw_column AS nearest_column,
        levenshtein(unmapped.raw_column, field_map.raw_column)::INT AS distance,
        field_name
    FROM unmapped LEFT JOIN field_map ON levenshtein(unmapped.raw_column, field_map.raw_column) <= 2
    QUALIFY row_number() OVER (PARTITION BY unmapped.raw_column ORDER BY distance, nearest_column, field_name) = 1
)
SELECT
    raw_column,
    count(raw_value) AS filled_rows,
    nearest_column,
    distance,
    field_name,
    if(field_name IS NULL, NULL, count(raw_value) - count(field_value)) AS recoverable_rows
FROM guesses
LEFT JOIN raw_values USING (raw_column)
LEFT JOIN (SELECT row_no, field_name, field_value FROM field_values WHERE chosen) USING (row_no, field_name)
GROUP BY raw_column, nearest_column, distance, field_name
