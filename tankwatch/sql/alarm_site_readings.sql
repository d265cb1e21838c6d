WITH current AS (
    SELECT * FROM alarm_log WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY alarm_id
        ORDER BY last_updated DESC, CASE WHEN is_active = false THEN 1 ELSE 0 END DESC,
                 site_id DESC NULLS LAST, code DESC NULLS LAST, device DESC NULLS LAST,
                 device_name DESC NULLS LAST, status DESC NULLS LAST, is_active DESC NULLS LAST,
                 date_time DESC NULLS LAST) = 1
),
asked AS (
    SELECT a.alarm_id, a.site_id, a.code, a.date_time AS raised_at, u.storage_id, u.storage_type_id
    FROM current a
    LEFT JOIN (SELECT * FROM storage_units WHERE storage_type_id <> 102) u USING (site_id)
    WHERE a.date_time IS NOT NULL AND a.code <> 7112
),
-- One reading per tank and time, so that the time decides which is the newest.
readings AS (
    SELECT * FROM inventory_log
    WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, storage_id, storage_type_id, last_updated
        ORDER BY gross_volume DESC NULLS LAST, ullage DESC NULLS LAST,
                 gross_water_volume DESC NULLS LAST, water_level DESC NULLS LAST) = 1
)
SELECT a.alarm_id, a.site_id, a.code, a.raised_at, a.storage_id, a.storage_type_id,
       r.last_updated, r.gross_volume, r.ullage, r.gross_water_volume, r.water_level
FROM asked a
ASOF LEFT JOIN readings r
    ON a.site_id = r.site_id AND a.storage_id = r.storage_id AND a.storage_type_id = r.storage_type_id
    AND a.raised_at >= r.last_updated
