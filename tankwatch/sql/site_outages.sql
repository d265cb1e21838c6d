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
)
SELECT site_id, stale_from,
       CASE WHEN NOT bool_or(ongoing) THEN max(ends) END AS stale_until,
       CAST(floor(epoch_us(max(ends) - stale_from) / 1000000) AS BIGINT) AS stale_seconds,
       count(DISTINCT tank) AS silent_tanks
FROM periods
GROUP BY site_id, stale_from
