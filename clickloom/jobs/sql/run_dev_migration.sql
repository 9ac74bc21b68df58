WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_relation ORDER BY load_id) <= 10000 AS taken
    FROM copies WHERE included
)
SELECT
    source_relation,
    count(*) AS raw_rows,
    count(*) FILTER (taken) AS base_rows,
    NOT bool_and(taken) AS capped,
    count(*) FILTER (taken AND place = 1) AS final_rows
FROM (SELECT *, row_number() OVER (PARTITION BY taken, event_id ORDER BY precedence, load_id) AS place FROM numbered)
GROUP BY source_relation
