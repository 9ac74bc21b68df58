SELECT event_id, source_relation, load_id, app_id, original_event_name, event_name, event FROM classified
