-- uses: distinct_events
WITH placed AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start FROM distinct_events),
grid AS (
    SELECT cluster_name,
           unnest(generate_series(min(period_start), max(period_start), INTERVAL 5 MINUTE)) AS period_start
    FROM placed GROUP BY cluster_name
),
counters AS (
    SELECT cluster_name, period_start, count(*) FILTER (kind = 'heartbeat') AS heartbeats,
           count(*) FILTER (kind = 'exit') AS pods_processed, count(*) FILTER (is_abuse) AS ip_abuse
    FROM grid LEFT JOIN placed USING (cluster_name, period_start)
    GROUP BY ALL
),
lives AS (
    SELECT cluster_name, node, min(period_start) AS seen, min(period_start) FILTER (is_abuse) AS tainted,
           coalesce(min(period_start) FILTER (kind = 'node_down'), 'infinity') AS down
    FROM placed WHERE node IS NOT NULL GROUP BY ALL
),
gauges AS (
    SELECT g.cluster_name, period_start,
           count(node) AS nodes, count(*) FILTER (tainted <= period_start) AS nodes_tainted
    FROM grid g LEFT JOIN lives l ON l.cluster_name = g.cluster_name AND seen <= period_start AND period_start < down
    GROUP BY ALL
)
SELECT *, 100 * nodes_tainted / nullif(nodes, 0) AS tainted_pct
FROM counters JOIN gauges USING (cluster_name, period_start)
