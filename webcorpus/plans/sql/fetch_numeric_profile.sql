WITH cells AS (
    SELECT 'page_fetches' AS table_name, 'status' AS column_name, status::double AS v FROM page_fetches
    UNION ALL SELECT 'page_fetches', 'duration_ms', duration_ms FROM page_fetches
    UNION ALL SELECT 'monitor_events', 'exit_code', exit_code FROM monitor_events
    UNION ALL SELECT 'monitor_events', 'duration_s', duration_s FROM monitor_events
    UNION ALL SELECT 'monitor_events', 'hourly_price', hourly_price FROM monitor_events
    UNION ALL SELECT 'page_fetches', unnest(['status', 'duration_ms']), NULL
    UNION ALL SELECT 'monitor_events', unnest(['exit_code', 'duration_s', 'hourly_price']), NULL
)
SELECT table_name, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT * REPLACE (nullif(v, 'NaN'::double) AS v) FROM cells)
GROUP BY ALL
