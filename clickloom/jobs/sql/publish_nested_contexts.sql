SELECT
    event_id,
    raw.context_os_name AS os_type,
    raw.context_os_version AS os_version,
    raw.context_device_manufacturer AS device_manufacturer,
    raw.context_device_model AS device_model,
    raw.context_network_carrier AS carrier,
    raw.context_app_version AS app_version,
    raw.context_app_build AS app_build,
    resource ->> '$.resource_id' AS resource_id,
    resource ->> '$.resource_title' AS resource_title,
    contexts_com_example_ui_element_1 ->> '$[0].schema' AS ui_schema,
    if(json_type(ui_data) = 'ARRAY', json_array_length(ui_data), NULL)::INT AS ui_elements,
    ui_data ->> '$[0].name' AS ui_name,
    ui_data ->> '$[0].action' AS ui_action,
    contexts_com_example_email_list_1 ->> '$[0].schema' AS email_schema,
    if(json_type(email_data) = 'ARRAY', json_array_length(email_data), NULL)::INT AS email_lists,
    try_cast(regexp_extract(email_data ->> '$[0].id', '^-?\d+$') AS INT) AS list_id,
    email_data ->> '$[0].name' AS list_name
FROM final_events
