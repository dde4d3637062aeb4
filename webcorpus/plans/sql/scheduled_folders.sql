-- Each distinct folder of each execution whose cleanup was scheduled, with the times of deletion and check.
-- uses: execution_inputs
WITH scheduled AS (
    SELECT execution_id, json_extract(request, '$.s3_deletion_config') AS config, min(recorded_at) AS scheduled_at
    FROM stage_checkpoints JOIN execution_inputs USING (execution_id)
    WHERE stage = 'schedule_s3_deletion' AND status = 'SUCCEEDED'
    GROUP BY ALL
),
listed AS (
    SELECT execution_id, scheduled_at, unnest(json_extract(config, '$.folders[*]')) AS entry,
           json_extract(config, '$.deletion_delay_seconds') AS deletion,
           json_extract(config, '$.check_delay_seconds') AS checking
    FROM scheduled
)
SELECT DISTINCT execution_id, json_extract_string(entry, '$') AS folder,
       scheduled_at + to_seconds(if(json_type(deletion) LIKE '%BIGINT', try_cast(deletion AS bigint), 86400))
       AS delete_at,
       scheduled_at + to_seconds(if(json_type(checking) LIKE '%BIGINT', try_cast(checking AS bigint), 86520))
       AS check_at
FROM listed
WHERE json_type(entry) = 'VARCHAR' AND json_extract_string(entry, '$') <> ''
