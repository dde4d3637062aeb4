-- uses: ten_minute_counts, exit_code_monitor
WITH readings AS (
    SELECT cluster_name, 'monitor-down' AS alarm, period_start, heartbeats::double AS metric_value,
           heartbeats < 1 AS breached
    FROM ten_minute_counts
    UNION ALL
    SELECT cluster_name, 'high-ip-abuse-rate', period_start, detections, detections > 10 FROM ten_minute_counts
    UNION ALL
    SELECT cluster_name, 'too-many-tainted-nodes', period_start, tainted_pct, tainted_pct > 50 FROM exit_code_monitor
)
SELECT cluster_name, alarm, period_start, metric_value,
       lag(breached) OVER (PARTITION BY cluster_name, alarm ORDER BY period_start) IS NOT TRUE AS is_new
FROM readings
QUALIFY breached
