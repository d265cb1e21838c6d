WITH decoded AS (
    SELECT a.alarm_id, s.name AS store_name, cat.name AS category, dev.name AS device_type,
           a.device, a.device_name, c.name AS description, st.name AS status,
           a.date_time, a.last_updated
    FROM alarm_log a
    JOIN alarm_codes c ON a.code = c.code
    JOIN alarm_categories cat ON c.category = cat.code
    JOIN alarm_devices dev ON c.device = dev.code
    JOIN alarm_statuses st ON a.status = st.code
    JOIN sites s ON a.site_id = s.site_id
)
SELECT * FROM decoded
