WITH numbered AS (
    SELECT *, unnest([1000, 10000, 100000]) AS row_cap
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_relation ORDER BY load_id) AS place FROM copies WHERE included
    )
)
SELECT
    row_cap,
    source_schema,
    count(*) FILTER (place <= row_cap) AS base_rows,
    count(*) FILTER (place <= row_cap AND copy_place = 1) AS final_rows,
    count(DISTINCT source_relation) FILTER (place > row_cap) AS capped_relations
FROM (
    SELECT *, row_number() OVER (PARTITION BY row_cap, place <= row_cap, event_id ORDER BY precedence) AS copy_place
    FROM numbered
)
GROUP BY ALL
