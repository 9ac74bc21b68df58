WITH envelopes AS (
    SELECT *, envelope -> '$[0].data' AS data, if(json_type(data) = 'ARRAY', data -> '$[*]', [data]) AS elements
    FROM (
        UNPIVOT (SELECT event_id, collector_tstamp, COLUMNS('^contexts_') FROM final_events)
        ON COLUMNS('^contexts_') INTO NAME context_column VALUE envelope
    )
    WHERE envelope <> '[]'
)
SELECT
    event_id,
    regexp_extract(context_column, 'example_(.*)_1', 1) AS context_name,
    generate_subscripts(elements, 1)::INT - 1 AS element_index,
    collector_tstamp,
    envelope ->> '$[0].schema' AS schema_uri,
    unnest(elements)::VARCHAR AS element
FROM envelopes
