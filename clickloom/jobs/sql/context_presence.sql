SELECT
    source_relation,
    original_event_name,
    if(ui_data IS NULL, 'No', 'Has') || ' UI Context' AS ui_status,
    if(email_data IS NULL, 'No', 'Has') || ' Email Context' AS email_status
FROM final_events
WHERE starts_with(source_relation, 'site_web')
