SELECT DISTINCT
    source_relation,
    load_id,
    raw_column,
    'dvce_screen' || regexp_extract(raw_column, 'width|height') AS field_name,
    id AS event_id,
    raw_value
FROM (
    UNPIVOT (SELECT source_relation, load_id, id, COLUMNS('screen_')::VARCHAR FROM included_rows)
    ON COLUMNS('screen_') INTO NAME raw_column VALUE raw_value
)
WHERE try_cast(regexp_extract(raw_value, '^\s*([+-]?\d+)\s*$', 1) AS INT) IS NULL
