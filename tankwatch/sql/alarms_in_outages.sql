WITH readings AS (
    SELECT site_id, storage_id, storage_type_id, last_updated,
           lead(last_updated) OVER (
               PARTITION BY site_id, storage_id, storage_type_id ORDER BY last_updated) AS following
    FROM inventory_log
    WHERE site_id IS NOT NULL AND storage_id IS NOT NULL AND storage_type_id <> 102
      AND last_updated <= TIMESTAMP '2026-03-14 23:59:59'
),
silences AS (
    SELECT site_id, (storage_id, storage_type_id) AS tank, following IS NULL AS ongoing,
           last_updated + INTERVAL 17 MINUTE AS starts,
           coalesce(following, TIMESTAMP '2026-03-14 23:59:59') AS ends
    FROM readings
    WHERE last_updated + INTERVAL 17 MINUTE < coalesce(following, TIMESTAMP '2026-03-14 23:59:59')
),
-- A stale period starts at a silence that no other silence of the site reaches from before.
starts AS (
    SELECT DISTINCT s.site_id, s.starts AS stale_from
    FROM silences s
    ANTI JOIN silences o ON o.site_id = s.site_id AND o.starts < s.starts AND o.ends >= s.starts
),
periods AS (
    SELECT s.*, p.stale_from
    FROM silences s ASOF JOIN starts p ON s.site_id = p.site_id AND s.starts >= p.stale_from
),
outages AS (
    SELECT site_id, stale_from, CASE WHEN NOT bool_or(ongoing) THEN max(ends) END AS stale_until
    FROM periods GROUP BY site_id, stale_from
),
current AS (
    SELECT * FROM alarm_log WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY alarm_id
        ORDER BY last_updated DESC, CASE WHEN is_active = false THEN 1 ELSE 0 END DESC,
                 site_id DESC NULLS LAST, code DESC NULLS LAST, device DESC NULLS LAST,
                 device_name DESC NULLS LAST, status DESC NULLS LAST, is_active DESC NULLS LAST,
                 date_time DESC NULLS LAST) = 1
),
alarms AS (
    SELECT alarm_id, site_id, code, date_time AS raised_at,
           CASE WHEN is_active IS NOT TRUE THEN last_updated END AS cleared_at
    FROM current WHERE date_time IS NOT NULL AND code <> 7112
)
SELECT o.site_id, o.stale_from, o.stale_until, a.alarm_id, a.code, c.name AS description, a.raised_at, a.cleared_at
FROM outages o
LEFT JOIN alarms a
    ON a.site_id = o.site_id
    AND a.raised_at < coalesce(o.stale_until, TIMESTAMP '2026-03-14 23:59:59')
    AND (a.cleared_at IS NULL OR a.cleared_at > o.stale_from)
LEFT JOIN alarm_codes c ON c.code = a.code
