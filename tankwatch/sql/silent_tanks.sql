WITH units AS (
    SELECT u.site_id, u.storage_id, u.storage_type_id, s.name AS store_name, u.name AS tank_name
    FROM storage_units u JOIN sites s ON u.site_id = s.site_id
    WHERE u.storage_type_id IN (100, 101)
),
newest AS (
    SELECT site_id, storage_id, storage_type_id, max(last_updated) AS last_updated
    FROM inventory_log
    WHERE site_id IS NOT NULL AND storage_id IS NOT NULL AND storage_type_id IS NOT NULL
    GROUP BY ALL
)
SELECT u.*, n.last_updated,
       CAST(floor(epoch_us(TIMESTAMP '2026-03-14 23:59:59' - n.last_updated) / 1000000) AS BIGINT) AS silent_seconds
FROM units u LEFT JOIN newest n
  ON u.site_id = n.site_id AND u.storage_id = n.storage_id AND u.storage_type_id = n.storage_type_id
WHERE n.last_updated IS NULL OR n.last_updated + INTERVAL 17 MINUTE < TIMESTAMP '2026-03-14 23:59:59'
