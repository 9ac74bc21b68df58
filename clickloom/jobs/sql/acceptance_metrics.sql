WITH judged AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY event_id ORDER BY precedence, load_id) = 1 AS survives,
        [
            size FOR size IN [
                raw.context_screen_width::VARCHAR, raw.context_screen_height::VARCHAR,
                raw.screen_width, raw.screen_height
            ] IF size IS NOT NULL AND try_cast(regexp_extract(size, '^\s*([+-]?\d+)\s*$', 1) AS INT) IS NULL
        ] AS bad_sizes
    FROM copies WHERE included
)
SELECT
    source_schema,
    count(*) AS base_rows,
    count(DISTINCT event_id) + count(*) FILTER (event_id IS NULL) AS expected_events,
    count(*) FILTER (survives) AS final_events,
    count(*) FILTER (survives AND rename_rule_id IS NULL) AS unclassified_events,
    count(*) FILTER (len(bad_sizes) > 0) AS error_rows,
    100 * final_events > 99 * expected_events AS complete_ok,
    100 * unclassified_events < final_events AS classified_ok,
    1000 * error_rows < base_rows AS errors_ok,
    complete_ok AND classified_ok AND errors_ok AS accepted
FROM judged
GROUP BY source_schema
