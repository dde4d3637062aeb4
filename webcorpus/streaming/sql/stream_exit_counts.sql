-- uses: distinct_events
SELECT cluster_name, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, exit_code,
       count(*) FILTER (received_at <= ts + INTERVAL 10 MINUTE) AS pods,
       count(*) FILTER (received_at > ts + INTERVAL 10 MINUTE) AS late_pods
FROM distinct_events
WHERE kind = 'exit'
GROUP BY ALL
