SELECT unnest(final_row) FROM final_events
