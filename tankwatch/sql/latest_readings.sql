SELECT * EXCLUDE (r) FROM (
    SELECT l.*, rank() OVER (
        PARTITION BY site_id, storage_id, storage_type_id ORDER BY last_updated DESC) AS r
    FROM inventory_log l
    WHERE site_id IS NOT NULL AND storage_id IS NOT NULL AND storage_type_id IS NOT NULL
      AND last_updated IS NOT NULL)
WHERE r = 1
