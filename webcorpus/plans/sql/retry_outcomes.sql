WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY execution_id, workspace, command_name ORDER BY started_at, run_id) AS place
    FROM tool_runs
)
SELECT run_id, lead(run_id) OVER series AS next_run_id,
       date_diff('microsecond', started_at, lead(started_at) OVER series) / 1e6 AS wait_s,
       CASE WHEN lead(run_id) OVER series IS NULL THEN 'not_retried'
            WHEN lead(exit_code) OVER series = 0 THEN 'recovered'
            WHEN lead(exit_code) OVER series IS NULL THEN 'unfinished' ELSE 'failed_again' END AS outcome,
       (min(if(exit_code = 0, place, NULL)) OVER (series ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - place)::int
       AS retries_to_success
FROM placed
WINDOW series AS (PARTITION BY execution_id, workspace, command_name ORDER BY place)
QUALIFY exit_code <> 0
