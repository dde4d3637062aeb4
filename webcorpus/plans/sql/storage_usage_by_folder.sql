WITH objects AS (
    SELECT coalesce(dataset, '') AS dataset, string_split(object_key, '/') AS parts, size_bytes, modified_at
    FROM object_listings LEFT JOIN crawl_executions USING (execution_id)
    WHERE phase = 'before'
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(dataset, ''), object_key ORDER BY listed_at DESC, execution_id DESC) = 1
)
SELECT dataset,
       CASE len(parts) WHEN 1 THEN '' WHEN 2 THEN parts[1] || '/' ELSE parts[1] || '/' || parts[2] || '/' END AS folder,
       count(*) AS objects, coalesce(sum(size_bytes), 0)::bigint AS total_bytes,
       count(*) - count(size_bytes) AS unsized, max(modified_at) AS last_modified
FROM objects
GROUP BY ALL
