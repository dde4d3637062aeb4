-- uses: execution_inputs
SELECT execution_id, stage, stage_no::int AS stage_no,
       (row_number() OVER (PARTITION BY execution_id ORDER BY stage_no))::int AS step_no
FROM (SELECT *, unnest(stages) AS stage, generate_subscripts(stages, 1) AS stage_no FROM execution_inputs)
WHERE json_extract(request, '$.stages.' || stage)::varchar = 'true'
