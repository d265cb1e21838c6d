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
)
SELECT * FROM current
