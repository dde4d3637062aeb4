-- uses: scheduled_folders, scheduled_objects
WITH objects AS (
    SELECT execution_id, folder, object_key,
           bool_or(phase = 'before') AS was_there, bool_or(phase = 'after') AS is_there,
           max(size_bytes) FILTER (phase = 'after') AS size_left
    FROM scheduled_objects GROUP BY ALL
)
SELECT execution_id, folder,
       count(*) FILTER (was_there) AS planned, count(*) FILTER (was_there AND is_there) AS remaining,
       count(*) FILTER (is_there AND NOT was_there) AS appeared, coalesce(sum(size_left), 0)::bigint AS bytes_left,
       CASE WHEN execution_id NOT IN (SELECT execution_id FROM object_listings WHERE phase = 'after') THEN 'unchecked'
            WHEN bool_or(is_there) THEN 'not_clean' ELSE 'clean' END AS verdict
FROM scheduled_folders LEFT JOIN objects USING (execution_id, folder)
GROUP BY execution_id, folder
