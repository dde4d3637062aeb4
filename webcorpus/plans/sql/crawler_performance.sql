-- uses: distinct_events
WITH exits AS (SELECT *, nullif(duration_s, 'NaN'::double) AS took FROM distinct_events WHERE kind = 'exit')
SELECT execution_id, cluster_name, count(*) AS pods, count(*) FILTER (exit_code = 0) / count(*) AS success_rate,
       count(DISTINCT node) AS nodes, avg(took) AS mean_s, quantile_cont(took, 0.5) AS median_s,
       quantile_cont(took, 0.95) AS p95_s, max(took) AS max_s
FROM exits
GROUP BY ALL
