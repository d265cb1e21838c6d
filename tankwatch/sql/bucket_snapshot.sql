WITH candidates AS (
    SELECT l.site_id, l.storage_id, l.storage_type_id, l.gross_volume, l.ullage,
           l.gross_water_volume, l.water_level, l.last_updated, u.name AS tank_name, u.product_name
    FROM inventory_log l
    JOIN storage_units u
      ON l.site_id = u.site_id AND l.storage_id = u.storage_id AND l.storage_type_id = u.storage_type_id
    WHERE l.storage_type_id <> 102 AND l.last_updated IS NOT NULL
),
choice AS (
    SELECT CASE WHEN count(*) FILTER (WHERE last_updated >= TIMESTAMP '2026-03-14 23:45:00'
                                        AND last_updated < TIMESTAMP '2026-03-15 00:00:00') > 0
                THEN TIMESTAMP '2026-03-14 23:45:00' ELSE TIMESTAMP '2026-03-14 23:30:00' END AS b
    FROM candidates
),
picked AS (
    SELECT c.* FROM candidates c, choice
    WHERE c.last_updated >= choice.b AND c.last_updated < choice.b + INTERVAL 15 MINUTE
)
SELECT p.*, s.name AS store_name, (SELECT b FROM choice) AS bucket_start
FROM picked p RIGHT JOIN sites s ON p.site_id = s.site_id
