-- Each monitor event once.
SELECT DISTINCT *, coalesce(kind = 'exit' AND exit_code = 2, false) AS is_abuse FROM monitor_events
