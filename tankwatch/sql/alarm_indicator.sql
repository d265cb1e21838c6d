WITH current AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT a.*, row_number() OVER (
            PARTITION BY alarm_id
            ORDER BY last_updated DESC,
                     CASE WHEN is_active = false THEN 1 ELSE 0 END DESC,
                     site_id DESC NULLS LAST, code DESC NULLS LAST, device DESC NULLS LAST,
                     device_name DESC NULLS LAST, status DESC NULLS LAST, is_active DESC NULLS LAST,
                     date_time DESC NULLS LAST) AS r
        FROM alarm_log a WHERE last_updated IS NOT NULL)
    WHERE r = 1
),
active AS (
    SELECT * FROM current
    WHERE coalesce(is_active, false) AND code IS NOT NULL AND code NOT IN (7112)
      AND CAST(last_updated AS DATE) = DATE '2026-03-14'
),
decoded AS (
    SELECT a.alarm_id, s.name AS store_name, cat.name AS category, dev.name AS device_type,
           a.device, a.device_name, c.name AS description, st.name AS status,
           a.date_time, a.last_updated
    FROM active a
    JOIN alarm_codes c ON a.code = c.code
    JOIN alarm_categories cat ON c.category = cat.code
    JOIN alarm_devices dev ON c.device = dev.code
    JOIN alarm_statuses st ON a.status = st.code
    JOIN sites s ON a.site_id = s.site_id
)
SELECT count(*) > 0 AS any_alarm, count(*) AS alarm_count FROM decoded
