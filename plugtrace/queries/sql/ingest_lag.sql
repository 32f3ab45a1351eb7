-- Uses: parsed_events
SELECT ingest_ts::DATE AS ingest_day, count(*) AS calls,
    count(*) FILTER (call_time::DATE < ingest_ts::DATE) AS late_calls,
    count(DISTINCT call_time::DATE) AS content_days,
    quantile_disc(lag, 0.5) AS p50_lag, quantile_disc(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM (SELECT *, (epoch_us(ingest_ts) - epoch_us(call_time)) / 1e6 AS lag FROM parsed_events)
WHERE action IS NOT NULL AND call_time IS NOT NULL
GROUP BY ingest_day
