SELECT unnest(final_row)
FROM migrated
WHERE included AND year(derived_tstamp) = 2024
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY precedence, load_id) = 1
