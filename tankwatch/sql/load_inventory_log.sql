SELECT *, CAST(last_updated AS DATE) AS reading_date
FROM inventory_log
WHERE site_id IS NOT NULL AND storage_id IS NOT NULL AND storage_type_id IS NOT NULL
  AND last_updated IS NOT NULL
