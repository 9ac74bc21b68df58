SELECT event_id, contexts_org_example_mobile_context_1, contexts_org_example_mobile_application_1 FROM final_events
