WITH fates AS (
    SELECT source_relation, CASE
        WHEN row_number() OVER by_precedence = 1 THEN 'final'
        WHEN event_id IS NULL THEN 'null_id'
        WHEN first(source_relation) OVER by_precedence = source_relation THEN 'same'
        ELSE 'other'
    END AS fate
    FROM copies WHERE included
    WINDOW by_precedence AS (PARTITION BY event_id ORDER BY precedence, load_id)
    UNION ALL
    SELECT source_relation, 'skipped' FROM raw_rows
    WHERE source_relation NOT IN (SELECT source_relation FROM declared WHERE included)
)
SELECT
    source_relation,
    CASE included WHEN true THEN 'included' WHEN false THEN 'excluded' ELSE 'undeclared' END AS status,
    count(fate) AS raw_rows,
    count(*) FILTER (fate = 'skipped') AS skipped_rows,
    count(*) FILTER (fate = 'final') AS final_rows,
    count(*) FILTER (fate = 'null_id') AS null_id_rows,
    count(*) FILTER (fate = 'same') AS same_relation_copies,
    count(*) FILTER (fate = 'other') AS other_relation_copies
FROM fates FULL JOIN declared USING (source_relation)
GROUP BY ALL
