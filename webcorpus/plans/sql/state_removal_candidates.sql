WITH lines AS (
    SELECT run_id, generate_subscripts(string_split(console, chr(10)), 1)::int AS line_no, execution_id, workspace,
           unnest(string_split(console, chr(10))) AS address
    FROM tool_runs
    WHERE command_name = 'state list' AND exit_code = 0
)
SELECT *,
       [word FOR word IN ['helm_release', 'kubectl_manifest', 'kubernetes_'] IF contains(address, word)][1] AS matched
FROM lines
WHERE matched IS NOT NULL
