-- Static and conditional rules together; `place` orders the active ones of one kind, relation and type.
SELECT *, row_number() OVER (PARTITION BY kind, relation, context_type, is_active ORDER BY rule_id) AS place
FROM (
    SELECT 'static' AS kind, lower(table_schema || '.' || table_name) AS relation, * FROM static_context_rules
    UNION ALL BY NAME
    SELECT 'conditional' AS kind, lower(table_schema || '.' || table_name) AS relation, * FROM conditional_context_rules
)
