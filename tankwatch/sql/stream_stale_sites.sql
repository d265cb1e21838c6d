WITH per_tank AS (
    SELECT site_id, storage_id, storage_type_id, max(last_updated) AS newest
    FROM inventory_log
    WHERE site_id IS NOT NULL AND storage_id IS NOT NULL AND storage_type_id IS NOT NULL
      AND last_updated IS NOT NULL AND storage_type_id <> 102
    GROUP BY ALL
)
SELECT site_id, min(newest) AS oldest_latest,
       min(newest) + INTERVAL 17 MINUTE < TIMESTAMP '2026-03-14 23:59:59' AS stale
FROM per_tank GROUP BY site_id
