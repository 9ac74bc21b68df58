-- Every distinct copy with every active context rule of its relation. `applies` says whether the rule counts while
-- only first rules are tried, and `holds` whether it counts when all are.
SELECT DISTINCT
    source_relation, load_id, kind, context_type, rule_id, context_data,
    CASE condition_field
        WHEN 'podcast_name' THEN [podcast_name]
        WHEN 'mailing_list' THEN [mailing_list]
        WHEN 'social_channel_navigated_to' THEN [social_channel_navigated_to]
        WHEN 'resource_series' THEN [resource_series]
    END AS tested,
    place = 1 AND (
        kind = 'static'
        OR (context_type = 'ui_element' AND condition_operator = 'IS NULL' AND resource_series IS NULL)
        OR (context_type = if(condition_field = 'mailing_list', 'email_list', 'ui_element')
            AND tested[1] = condition_value)
    ) AS applies,
    CASE
        WHEN kind = 'static' THEN place = 1
        WHEN tested IS NULL THEN false
        WHEN condition_operator = '=' THEN tested[1] = condition_value
        WHEN condition_operator = 'IS NULL' THEN tested[1] IS NULL
        WHEN condition_operator = 'LIKE' THEN tested[1] LIKE condition_value
    END AS holds
FROM copies
JOIN context_rules ON relation = source_relation AND is_active
