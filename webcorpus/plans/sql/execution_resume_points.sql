-- uses: execution_inputs, enabled_stages, stage_states
WITH progress AS (
    SELECT execution_id, request, count(stage) AS enabled, count(*) FILTER (status = 'SUCCEEDED') AS done,
           first(stage ORDER BY step_no) FILTER (status IS DISTINCT FROM 'SUCCEEDED') AS resume_stage,
           first(status ORDER BY step_no) FILTER (status IS DISTINCT FROM 'SUCCEEDED') AS resume_status
    FROM execution_inputs
    LEFT JOIN enabled_stages USING (execution_id)
    LEFT JOIN stage_states USING (execution_id, stage)
    GROUP BY ALL
)
SELECT execution_id, enabled::int AS stages_enabled, done::int AS stages_done, resume_stage,
       CASE WHEN request IS NULL THEN 'invalid' WHEN resume_stage IS NULL THEN 'complete'
            WHEN resume_status = 'FAILED' THEN 'failed' WHEN resume_status = 'RUNNING' THEN 'running'
            ELSE 'pending' END AS state
FROM progress
