-- uses: exit_code_monitor
WITH periods AS (
    SELECT *, min(if(tainted_pct > 50, NULL, period_start)) OVER (
                  PARTITION BY cluster_name ORDER BY period_start DESC) AS cleared_at
    FROM exit_code_monitor
)
SELECT cluster_name, min(period_start) AS started_at, count(*) AS periods, max(tainted_pct) AS peak_pct, cleared_at
FROM periods
WHERE tainted_pct > 50
GROUP BY cluster_name, cleared_at
