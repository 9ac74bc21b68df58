-- Every declared relation with every rename rule that matches it, active or not.
SELECT declared.source_relation, rename_rules.*
FROM declared
JOIN rename_rules ON CASE pattern_type
    WHEN 'EXACT' THEN source_relation = lower(source_pattern)
    WHEN 'LIKE' THEN source_relation LIKE lower(source_pattern)
END
