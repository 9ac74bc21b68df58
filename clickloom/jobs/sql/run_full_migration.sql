SELECT
    source_relation,
    count(*) AS base_rows,
    count(*) FILTER (survives) AS final_rows,
    count(*) FILTER (survives AND event = 'page_view') AS page_views,
    count(*) FILTER (survives AND event = 'page_ping') AS page_pings,
    count(*) FILTER (survives AND event = 'unstruct') AS unstruct_events,
    count(*) FILTER (survives AND concat(*COLUMNS('^contexts_')) <> repeat('[]', 5)) AS events_with_context
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY precedence, load_id) = 1 AS survives FROM enriched)
GROUP BY source_relation
