SELECT
    split_part(source_relation, '.', 1) AS source_schema,
    date_trunc('hour', collector_tstamp) AS hour_start,
    count(*) AS row_count,
    count(*) - count(event_id) AS null_ids,
    count(*) - count(derived_tstamp) AS null_times,
    count(*) FILTER (collector_tstamp > derived_tstamp + INTERVAL 1 HOUR) AS late_rows
FROM base_rows
GROUP BY ALL
