WITH counted AS (
    SELECT l.site_id, l.storage_id, l.storage_type_id, l.last_updated, max(l.gross_volume) AS volume
    FROM inventory_log l
    JOIN storage_units u USING (site_id, storage_id, storage_type_id)
    WHERE l.storage_type_id <> 102 AND l.last_updated <= TIMESTAMP '2026-03-14 23:59:59'
      AND l.gross_volume BETWEEN 0 AND coalesce(u.gross_storage_volume, 100000)
    GROUP BY ALL
),
steps AS (
    SELECT *, round(volume - lag(volume) OVER (
        PARTITION BY site_id, storage_id, storage_type_id ORDER BY last_updated), 2) AS rise
    FROM counted
),
-- Over all days, the fuel used is the first volume plus all deliveries minus the last volume.
tanks AS (
    SELECT site_id, storage_id, storage_type_id, max(last_updated) AS last_updated,
           CAST(trunc(arg_max(volume, last_updated)) AS BIGINT) AS gross_volume,
           round(arg_min(volume, last_updated) + coalesce(sum(rise) FILTER (rise > 500), 0)
                 - arg_max(volume, last_updated), 2) AS used,
           epoch_us(max(last_updated) - min(last_updated)) / 86400e6 AS days
    FROM steps
    GROUP BY ALL
),
named AS (
    SELECT t.*, s.name AS store_name,
           array_to_string(list_transform(regexp_extract_all(u.name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS tank_name,
           array_to_string(list_transform(regexp_extract_all(u.product_name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS product_name
    FROM tanks t
    JOIN storage_units u USING (site_id, storage_id, storage_type_id)
    JOIN sites s USING (site_id)
),
levelled AS (
    SELECT n.*, CASE WHEN n.store_name = 'Northway 25' AND (contains(tank_name, '1') OR contains(tank_name, '2'))
                     THEN 0 ELSE coalesce(w.warning_level, 0) END AS warning_level,
           CASE WHEN days >= 1 THEN used / days END AS daily_use
    FROM named n
    LEFT JOIN warning_thresholds w ON n.store_name = w.store_name AND n.product_name = w.product_name
)
SELECT site_id, storage_id, storage_type_id, store_name, tank_name, product_name, last_updated,
       gross_volume, warning_level, daily_use,
       CASE WHEN gross_volume <= warning_level THEN 0
            WHEN daily_use > 0 THEN (gross_volume - warning_level) / daily_use END AS days_left
FROM levelled
