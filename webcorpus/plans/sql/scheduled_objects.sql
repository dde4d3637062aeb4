-- Each listed object that lies in a scheduled folder, with the longest such folder.
-- uses: scheduled_folders
SELECT execution_id, phase, object_key, folder, size_bytes, delete_at, check_at
FROM object_listings JOIN scheduled_folders USING (execution_id)
WHERE starts_with(object_key, folder)
QUALIFY row_number() OVER (PARTITION BY execution_id, phase, object_key ORDER BY length(folder) DESC) = 1
