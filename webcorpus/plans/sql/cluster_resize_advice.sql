-- uses: distinct_events
WITH tiers AS (
    SELECT execution_id, CASE WHEN json_valid(settings_json) THEN settings_json ->> '$.cluster_level' END AS tier
    FROM crawl_executions
),
shares AS (
    SELECT execution_id, cluster_name, count(*) AS pods, count(*) FILTER (exit_code = 137) AS oom_killed,
           oom_killed / pods AS oom_share
    FROM distinct_events
    WHERE kind = 'exit'
    GROUP BY execution_id, cluster_name
)
SELECT shares.*, tier, if(oom_share > 0.05, larger, tier) AS advised_tier,
       CASE WHEN oom_share <= 0.05 THEN 'keep' WHEN tier IS NULL THEN 'tier unknown'
            WHEN tier = 'inst16' THEN 'already at the largest tier' ELSE 'grow' END AS advice
FROM shares
LEFT JOIN (
    tiers JOIN (VALUES ('inst4', 'inst8'), ('inst8', 'inst16'), ('inst16', 'inst16')) steps(tier, larger) USING (tier)
) USING (execution_id)
