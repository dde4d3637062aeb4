-- uses: keyed_fetches, distinct_events, stage_states
SELECT x.execution_id, env, count(fetch_id) AS fetches, count(*) FILTER (status = 200) AS ok_fetches,
       count(*) FILTER (status IN (403, 429)) AS refused, count(fetch_id) FILTER (status IS NULL) AS timeouts,
       count(fetch_id) FILTER (url_key IS NULL) AS invalid_urls,
       count(*) FILTER (status = 200 AND coalesce(html, '') = '') AS empty_pages,
       (SELECT count(*) FROM distinct_events e WHERE e.execution_id = x.execution_id AND kind = 'exit') AS pods,
       (SELECT count(*) FROM distinct_events e WHERE e.execution_id = x.execution_id AND is_abuse) AS ip_abuse,
       (SELECT count(*) FROM stage_states s WHERE s.execution_id = x.execution_id AND s.status = 'FAILED')
       AS failed_stages,
       count(*) FILTER (status = 200) / nullif(count(fetch_id), 0) AS ok_rate
FROM crawl_executions x LEFT JOIN keyed_fetches USING (execution_id)
GROUP BY x.execution_id, env
