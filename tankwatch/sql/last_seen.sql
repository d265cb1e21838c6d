SELECT site_id, storage_id, storage_type_id, max(last_updated) AS last_updated
FROM inventory_log
WHERE site_id IS NOT NULL AND storage_id IS NOT NULL AND storage_type_id IS NOT NULL
GROUP BY site_id, storage_id, storage_type_id
