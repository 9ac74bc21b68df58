SELECT event_id, source_relation, contexts_com_example_ui_element_1, contexts_com_example_email_list_1 FROM final_events
