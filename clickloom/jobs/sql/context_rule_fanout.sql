SELECT
    source_relation,
    count(*) FILTER (kind = 'static' AND context_type = 'ui_element') AS static_ui,
    count(*) FILTER (kind = 'static' AND context_type = 'email_list') AS static_email,
    count(*) FILTER (kind = 'static' AND context_type = 'resource') AS static_resource,
    count(*) FILTER (kind = 'conditional' AND context_type = 'ui_element') AS conditional_ui,
    count(*) FILTER (kind = 'conditional' AND context_type = 'email_list') AS conditional_email,
    events AS final_events,
    events * greatest(static_ui, 1) * greatest(static_email, 1) * greatest(static_resource, 1)
        * greatest(conditional_ui, 1) * greatest(conditional_email, 1) AS paired_rows
FROM (SELECT source_relation, count(*) AS events FROM classified GROUP BY ALL)
JOIN context_rules ON relation = source_relation AND is_active
GROUP BY source_relation, events
HAVING paired_rows > events
