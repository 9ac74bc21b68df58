-- Every usable raw value of a field, with the value that the field takes in that row.
SELECT *, first(field_value) OVER by_alias AS chosen_value, row_number() OVER by_alias = 1 AS chosen
FROM (
    SELECT
        row_no, field_name, raw_column, alias_place,
        if(
            field_name LIKE 'dvce_screen%',
            try_cast(regexp_extract(raw_value, '^\s*([+-]?\d+)\s*$', 1) AS INT)::VARCHAR,
            raw_value
        ) AS field_value
    FROM raw_values JOIN field_map USING (raw_column)
)
WHERE field_name IS NOT NULL AND field_value IS NOT NULL
WINDOW by_alias AS (PARTITION BY row_no, field_name ORDER BY alias_place)
