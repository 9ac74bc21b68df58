WITH texts AS (
    SELECT DISTINCT raw_column, raw_value
    FROM raw_values JOIN (SELECT row_no, source_relation, load_id FROM included_rows) USING (row_no)
    WHERE raw_value <> ''
        AND raw_column NOT IN (SELECT raw_column FROM field_map)
        AND raw_column NOT IN ('uuid_ts', 'price', 'seconds_played')
        AND (raw_column <> 'slot' OR load_id IN (SELECT load_id FROM android_events))
),
field_texts AS (
    SELECT DISTINCT field_name, field_value AS raw_value
    FROM field_values
    WHERE chosen AND NOT regexp_matches(field_name, 'tstamp|screen|cookies')
)
SELECT raw_column, field_name, column_values, count(*) AS shared_values, shared_values / column_values AS containment
FROM (SELECT *, count(*) OVER (PARTITION BY raw_column) AS column_values FROM texts)
JOIN field_texts USING (raw_value)
GROUP BY raw_column, field_name, column_values
HAVING containment >= 0.5
