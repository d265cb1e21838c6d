WITH latest AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT l.*, rank() OVER (
            PARTITION BY site_id, storage_id, storage_type_id ORDER BY last_updated DESC) AS r
        FROM inventory_log l
        WHERE site_id IS NOT NULL AND storage_id IS NOT NULL AND storage_type_id IS NOT NULL
          AND last_updated IS NOT NULL AND storage_type_id <> 102)
    WHERE r = 1
),
named AS (
    SELECT l.site_id, l.storage_id, l.storage_type_id, l.gross_volume, l.ullage,
           l.gross_water_volume, l.water_level, l.last_updated,
           u.name AS tank_name, u.product_name
    FROM latest l
    JOIN storage_units u
      ON l.site_id = u.site_id AND l.storage_id = u.storage_id
     AND l.storage_type_id = u.storage_type_id
),
snapshot AS (
    SELECT n.*, s.name AS store_name
    FROM named n RIGHT JOIN sites s ON n.site_id = s.site_id
),
projected AS (
    SELECT site_id, storage_id, storage_type_id, store_name,
           array_to_string(list_transform(regexp_extract_all(tank_name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS tank_name,
           array_to_string(list_transform(regexp_extract_all(product_name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS product_name,
           CAST(trunc(gross_volume) AS BIGINT) AS gross_volume,
           CAST(trunc(ullage) AS BIGINT) AS ullage,
           last_updated
    FROM snapshot WHERE site_id IS NOT NULL
),
looked AS (
    SELECT p.*, coalesce(t.warning_level, 0) AS warning_level
    FROM projected p
    LEFT JOIN warning_thresholds t
      ON p.store_name = t.store_name AND p.product_name = t.product_name
),
levels AS (
    SELECT DISTINCT l.store_name, l.site_id, l.storage_id, l.storage_type_id, l.tank_name,
           l.product_name, l.warning_level
    FROM looked l
),
valid AS (
    SELECT site_id, storage_id, storage_type_id, edited_at, edit_id,
           TRY_CAST(regexp_extract(warning_level, '^ *([0-9]+) *$', 1) AS INTEGER) AS new_level
    FROM threshold_edits
    WHERE regexp_matches(warning_level, '^ *([0-9]+) *$')
),
newest AS (
    SELECT site_id, storage_id, storage_type_id, arg_max(new_level, (edited_at, edit_id)) AS new_level
    FROM valid WHERE new_level IS NOT NULL
    GROUP BY site_id, storage_id, storage_type_id
)
SELECT l.store_name, l.site_id, l.storage_id, l.storage_type_id, NULLIF(l.tank_name, '') AS tank_name,
       NULLIF(l.product_name, '') AS product_name, coalesce(n.new_level, l.warning_level) AS warning_level
FROM levels l LEFT JOIN newest n
  ON l.site_id = n.site_id AND l.storage_id = n.storage_id AND l.storage_type_id = n.storage_type_id
