-- Each execution's stages with the status of their last checkpoint.
SELECT execution_id, stage, last(status ORDER BY recorded_at, checkpoint_id) AS status,
       min(recorded_at) AS started_at, max(recorded_at) AS ended_at, sum(cpu_seconds) AS cpu_seconds,
       list(error_text ORDER BY recorded_at, checkpoint_id) FILTER (status = 'FAILED' AND error_text IS NOT NULL)
       AS errors
FROM (SELECT DISTINCT * FROM stage_checkpoints)
GROUP BY execution_id, stage
