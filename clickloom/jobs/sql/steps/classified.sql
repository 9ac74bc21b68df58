-- The best copy of every id among the included sources.
SELECT * FROM copies WHERE included QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY precedence, load_id) = 1
