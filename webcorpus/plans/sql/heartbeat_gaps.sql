-- uses: distinct_events, ten_minute_counts
WITH numbered AS (
    SELECT *, sum(heartbeats) OVER (PARTITION BY cluster_name ORDER BY period_start) AS run FROM ten_minute_counts
),
runs AS (
    SELECT cluster_name, sum(heartbeats) AS heartbeats, count(*) AS periods, count(*) FILTER (heartbeats = 0) AS missed
    FROM numbered GROUP BY cluster_name, run
),
gaps AS (
    SELECT cluster_name, date_diff('microsecond', lag(ts) OVER (PARTITION BY cluster_name ORDER BY ts), ts) / 1e6 AS gap
    FROM distinct_events WHERE kind = 'heartbeat'
)
SELECT cluster_name, sum(heartbeats)::bigint AS heartbeats, sum(periods)::bigint AS periods,
       sum(missed)::bigint AS missed_periods, max(missed) AS longest_missed_run,
       (SELECT max(gap) FROM gaps WHERE gaps.cluster_name = runs.cluster_name) AS longest_gap_s
FROM runs
GROUP BY cluster_name
