-- Every non-null value of every included raw row, as text.
UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no, source_relation, load_id, table_schema, table_name))::VARCHAR
    FROM included_rows)
ON COLUMNS(* EXCLUDE (row_no)) INTO NAME raw_column VALUE raw_value
