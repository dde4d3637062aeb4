WITH failed AS (
    SELECT run_id, console, regexp_matches(console, 'Error (acquiring|releasing) the state lock') AS locked,
           if(contains(console, 'ResourceInUseException'),
              array_to_string([line FOR line IN string_split(console, chr(10))
                               IF regexp_matches(line, 'ResourceInUseException|Error:')][-5:], ' '),
              NULL) AS error_lines
    FROM tool_runs
    WHERE command_name IN ('plan', 'apply', 'destroy') AND exit_code <> 0
)
SELECT run_id,
       CASE WHEN locked THEN 'state_lock'
            WHEN contains(error_lines, 'ResourceInUseException') AND contains(error_lines, 'access entry')
                THEN 'access_entry'
            WHEN error_lines IS NOT NULL THEN 'resource_in_use' ELSE 'other' END AS cause,
       if(locked, coalesce(nullif(regexp_extract(console, 'ID:\s+([a-f0-9-]+)', 1), ''),
                           nullif(regexp_extract(console, 'lock ID\s+"([a-f0-9-]+)"', 1), '')), NULL) AS lock_id,
       error_lines
FROM failed
