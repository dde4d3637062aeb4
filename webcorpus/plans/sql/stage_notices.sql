-- uses: execution_inputs, enabled_stages, stage_states
SELECT execution_id, stage, status, started_at,
       if(status IN ('SUCCEEDED', 'FAILED'), date_diff('microsecond', started_at, ended_at) / 1e6, NULL) AS duration_s,
       cpu_seconds, coalesce(errors, []) AS errors,
       (SELECT arg_min(e.stage, e.stage_no) FROM enabled_stages e
        WHERE s.status = 'SUCCEEDED' AND e.execution_id = s.execution_id
          AND e.stage_no > list_position(i.stages, s.stage)) AS next_stage,
       if(json_extract(request, '$.notifications_enabled')::varchar = 'true',
          CASE status WHEN 'FAILED' THEN 'admin' WHEN 'SUCCEEDED' THEN 'user' END, NULL) AS recipient
FROM stage_states s LEFT JOIN execution_inputs i USING (execution_id)
