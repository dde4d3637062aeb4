-- uses: distinct_events
SELECT cluster_name, (row_number() OVER (PARTITION BY cluster_name ORDER BY ts DESC, event_id DESC))::int AS recency,
       event_id, ts, kind, node, exit_code
FROM distinct_events
QUALIFY recency <= 20
