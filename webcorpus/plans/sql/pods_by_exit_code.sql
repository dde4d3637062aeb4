-- uses: distinct_events
SELECT cluster_name, exit_code, count(*) AS pods,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster_name) AS share,
       CASE exit_code WHEN 0 THEN 'Success' WHEN 1 THEN 'General failure' WHEN 2 THEN 'IP abuse detected'
                      WHEN 137 THEN 'OOM killed' ELSE 'unknown' END AS meaning,
       CASE exit_code WHEN 0 THEN 'None' WHEN 1 THEN 'Log error' WHEN 2 THEN 'Taint node'
                      WHEN 137 THEN 'Investigate memory' END AS action
FROM distinct_events
WHERE kind = 'exit'
GROUP BY cluster_name, exit_code
