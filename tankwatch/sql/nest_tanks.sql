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
exempt AS (
    SELECT site_id, storage_id, storage_type_id, store_name, tank_name, product_name,
           gross_volume, ullage, last_updated,
           CASE WHEN store_name = 'Northway 25'
                 AND (contains(tank_name, '1') OR contains(tank_name, '2'))
                THEN 0 ELSE warning_level END AS warning_level
    FROM looked
),
flagged AS (
    SELECT *, coalesce(gross_volume <= warning_level, true) AS tank_low FROM exempt
)
SELECT store_name, list({'site_id': site_id, 'storage_id': storage_id, 'storage_type_id': storage_type_id, 'tank_name': tank_name, 'product_name': product_name, 'gross_volume': gross_volume, 'ullage': ullage, 'last_updated': last_updated, 'tank_low': tank_low} ORDER BY storage_type_id NULLS FIRST, storage_id NULLS FIRST, site_id NULLS FIRST, tank_name NULLS FIRST, product_name NULLS FIRST, gross_volume NULLS FIRST, ullage NULLS FIRST, last_updated NULLS FIRST, tank_low NULLS FIRST) AS tanks
FROM flagged GROUP BY store_name
