-- The relations that the manifest declares.
SELECT DISTINCT source_name || '.' || declared_name AS source_relation, source_name, included
FROM (SELECT source_name, included, unnest(table_names) AS declared_name FROM source_manifest)
WHERE declared_name IS NOT NULL
