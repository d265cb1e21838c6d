WITH alarms AS (
    SELECT alarm_id, site_id, code, last_updated AS alarm_time FROM alarm_log
    WHERE is_active AND code <> 7112 AND last_updated <= TIMESTAMP '2026-03-14 23:59:59'
),
readings AS (
    SELECT site_id, storage_id, storage_type_id, last_updated AS reading_time, gross_volume, water_level
    FROM inventory_log
    WHERE site_id IS NOT NULL AND storage_id IS NOT NULL AND storage_type_id <> 102
      AND last_updated <= TIMESTAMP '2026-03-14 23:59:59'
),
seen AS (
    SELECT least((SELECT max(alarm_time) FROM alarms), (SELECT max(reading_time) FROM readings)) AS t
)
SELECT DISTINCT a.alarm_id, a.site_id, a.code, a.alarm_time,
       r.storage_id, r.storage_type_id, r.reading_time, r.gross_volume, r.water_level
FROM alarms a
CROSS JOIN seen
LEFT JOIN readings r
    ON r.site_id = a.site_id AND r.reading_time BETWEEN a.alarm_time AND a.alarm_time + INTERVAL 15 MINUTE
WHERE r.site_id IS NOT NULL OR a.alarm_time + INTERVAL 15 MINUTE < t - INTERVAL 48 HOUR
