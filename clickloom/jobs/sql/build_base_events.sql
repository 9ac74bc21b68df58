SELECT * FROM base_rows
