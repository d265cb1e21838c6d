WITH tanks AS (
    SELECT u.site_id, u.storage_id, coalesce(u.gross_storage_volume, 100000) AS capacity,
           array_to_string(list_transform(regexp_extract_all(u.product_name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS product_name
    FROM storage_units u
    WHERE u.storage_type_id = 100 AND u.site_id IN (SELECT site_id FROM sites)
),
counted AS (
    SELECT t.site_id, t.storage_id, l.last_updated, max(l.gross_volume) AS volume
    FROM inventory_log l
    JOIN tanks t ON l.site_id = t.site_id AND l.storage_id = t.storage_id AND l.storage_type_id = 100
    WHERE l.last_updated IS NOT NULL AND l.gross_volume BETWEEN 0 AND t.capacity
    GROUP BY ALL
),
moments AS (
    SELECT t.site_id, t.storage_id, t.product_name, h.hour
    FROM tanks t, (SELECT unnest(generate_series(
        TIMESTAMP '2026-03-08 01:00:00', TIMESTAMP '2026-03-15 00:00:00', INTERVAL 1 HOUR)) AS hour) h
)
SELECT m.hour, m.product_name, sum(c.volume) AS gallons, count(*) AS tanks, min(c.last_updated) AS oldest_reading
FROM moments m
ASOF JOIN counted c
  ON m.site_id = c.site_id AND m.storage_id = c.storage_id AND m.hour >= c.last_updated
GROUP BY m.hour, m.product_name
