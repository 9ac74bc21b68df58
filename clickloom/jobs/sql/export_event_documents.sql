WITH members AS (
    UNPIVOT (
        SELECT event_id AS id, to_json(COLUMNS(*))::VARCHAR
        FROM (SELECT unnest(final_row) FROM final_events)
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME member VALUE json_text
)
SELECT id AS event_id, '{' || string_agg('"' || member || '":' || CASE
    WHEN member LIKE 'contexts%' THEN json_text ->> '$'
    WHEN member LIKE '%tstamp' THEN strftime((json_text ->> '$')::TIMESTAMP, '"%Y-%m-%dT%H:%M:%S.%fZ"')
    ELSE json_text
END, ',' ORDER BY member) || '}' AS document
FROM members
WHERE NOT (member LIKE 'contexts%' AND json_text = '"[]"')
GROUP BY id
