-- The raw rows of the included sources, numbered.
SELECT row_number() OVER (ORDER BY source_relation, load_id) AS row_no, *
FROM raw_rows
WHERE source_relation IN (SELECT source_relation FROM declared WHERE included)
