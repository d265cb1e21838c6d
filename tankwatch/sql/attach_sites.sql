WITH latest AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT l.*, rank() OVER (
            PARTITION BY site_id, storage_id, storage_type_id ORDER BY last_updated DESC) AS r
        FROM inventory_log l
        WHERE site_id IS NOT NULL AND storage_id IS NOT NULL AND storage_type_id IS NOT NULL
          AND last_updated IS NOT NULL AND storage_type_id <> 102)
    WHERE r = 1
),
named AS (
    SELECT l.site_id, l.storage_id, l.storage_type_id, l.gross_volume, l.ullage,
           l.gross_water_volume, l.water_level, l.last_updated,
           u.name AS tank_name, u.product_name
    FROM latest l
    JOIN storage_units u
      ON l.site_id = u.site_id AND l.storage_id = u.storage_id
     AND l.storage_type_id = u.storage_type_id
),
snapshot AS (
    SELECT n.*, s.name AS store_name
    FROM named n RIGHT JOIN sites s ON n.site_id = s.site_id
)
SELECT * FROM snapshot
