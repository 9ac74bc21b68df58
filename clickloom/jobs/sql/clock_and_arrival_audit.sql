SELECT
    source_schema,
    count(*) AS total_events,
    count(*) - count(delay) AS no_time,
    count(*) FILTER (delay < 0) AS in_future,
    count(*) FILTER (delay BETWEEN 0 AND 3_600_000_000) AS on_time,
    count(*) FILTER (delay BETWEEN 3_600_000_001 AND 86_400_000_000) AS late_hours,
    count(*) FILTER (delay BETWEEN 86_400_000_001 AND 30 * 86_400_000_000) AS late_days,
    count(*) FILTER (delay > 30 * 86_400_000_000) AS too_old,
    count(*) FILTER (abs(epoch_us(collector_tstamp) - epoch_us(dvce_sent_tstamp)) > 300_000_000) AS wrong_clock
FROM (SELECT *, epoch_us(collector_tstamp) - epoch_us(derived_tstamp) AS delay FROM classified)
GROUP BY source_schema
