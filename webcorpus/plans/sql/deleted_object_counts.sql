SELECT execution_id, split_part(command_name, ' ', 2) AS object_kind, count(*) AS runs,
       count(*) FILTER (exit_code IS DISTINCT FROM 0) AS failed_runs,
       coalesce(sum(len([line FOR line IN string_split(console, chr(10)) IF contains(line, 'deleted')]))
                FILTER (exit_code = 0), 0)::bigint AS deleted
FROM tool_runs
WHERE command_name IN ('delete jobs', 'delete pods', 'delete nodeclaims')
GROUP BY ALL
