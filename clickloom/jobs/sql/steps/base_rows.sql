-- The base table.
SELECT * EXCLUDE (raw) FROM conformed WHERE source_relation IN (SELECT source_relation FROM declared WHERE included)
