SELECT
    field_name,
    raw_column,
    alias_place AS precedence,
    count(row_no) AS filled_rows,
    count(*) FILTER (chosen) AS chosen_rows,
    count(*) FILTER (field_value <> chosen_value) AS overruled_rows
FROM field_map LEFT JOIN field_values USING (field_name, raw_column, alias_place)
WHERE field_name IN (SELECT field_name FROM field_map WHERE alias_place = 2)
GROUP BY ALL
