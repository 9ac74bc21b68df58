SELECT
    source_relation,
    context_type,
    CASE
        WHEN context_type = 'resource' THEN CASE
            WHEN ((data -> '$.resource_id') LIKE '"_%"') IS NOT true THEN 'no_id'
            WHEN ((data -> '$.resource_title') LIKE '"_%"') IS NOT true THEN 'no_title'
            ELSE 'ok'
        END
        WHEN json_type(data) <> 'ARRAY' THEN 'not_array'
        WHEN json_array_length(data) = 0 THEN 'empty'
        WHEN len([name FOR name IN json_extract(data, '$[*].name') IF name LIKE '"_%"']) < json_array_length(data)
            THEN 'no_name'
        WHEN context_type = 'email_list'
            AND len([id FOR id IN json_extract(data, '$[*].id') IF id SIMILAR TO '-?\d+']) < json_array_length(data)
            THEN 'bad_id'
        ELSE 'ok'
    END AS verdict,
    count(*) AS event_count
FROM (
    UNPIVOT (SELECT source_relation, ui_data AS ui_element, email_data AS email_list, resource FROM final_events)
    ON ui_element, email_list, resource INTO NAME context_type VALUE data
)
GROUP BY ALL
