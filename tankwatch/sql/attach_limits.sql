WITH setup AS (
    SELECT file_name, line_no,
           TRY_CAST(NULLIF(regexp_extract(file_name, 'site_(.*)\.tsv$', 1), '') AS BIGINT) AS site_id,
           CASE WHEN len(string_split(line, chr(9))) >= 32 THEN string_split(line, chr(9)) END AS f
    FROM export_lines WHERE starts_with(file_name, 'tank_setup/site_')
),
setup_typed AS (
    SELECT file_name, line_no, site_id,
           TRY_CAST(NULLIF(trim(replace(replace(f[26], '"', ''), ',', '')), '') AS DECIMAL(12,2)) AS capacity,
           TRY_CAST(NULLIF(trim(replace(replace(f[27], '"', ''), ',', '')), '') AS DECIMAL(12,2)) AS diameter,
           TRY_CAST(NULLIF(trim(replace(replace(f[28], '"', ''), ',', '')), '') AS DECIMAL(12,2)) AS max_product,
           TRY_CAST(NULLIF(trim(replace(replace(f[29], '"', ''), ',', '')), '') AS DECIMAL(12,2)) AS high,
           TRY_CAST(NULLIF(trim(replace(replace(f[30], '"', ''), ',', '')), '') AS DECIMAL(12,2)) AS low,
           TRY_CAST(NULLIF(trim(replace(replace(f[31], '"', ''), ',', '')), '') AS DECIMAL(12,2)) AS overfill,
           TRY_CAST(NULLIF(trim(replace(replace(f[32], '"', ''), ',', '')), '') AS DECIMAL(12,2)) AS delivery_limit
    FROM setup
),
sheet_tokens AS (
    SELECT file_name, line_no, regexp_split_to_array(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '\s+') AS t
    FROM export_lines
    WHERE starts_with(file_name, 'alarm_levels/')
      AND regexp_replace(line, '\s', '', 'g') <> ''
),
sheet AS (
    SELECT file_name, line_no, TRY_CAST(t[1] AS BIGINT) AS site_id,
           replace(t[2], '_', ' ') AS product,
           CASE WHEN t[-1] = '-' THEN 0.0 ELSE TRY_CAST(t[-1] AS DOUBLE) END AS water_level_limit
    FROM sheet_tokens WHERE lower(t[1]) <> 'store'
),
roster AS (
    SELECT u.site_id, u.storage_type_id, u.storage_id, u.name AS tank_name, u.product_name, s.name AS store_name
    FROM (SELECT * FROM storage_units WHERE storage_type_id = 100) u
    RIGHT JOIN sites s ON u.site_id = s.site_id
),
r_num AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY storage_id) - 1 AS ordinal
    FROM roster WHERE site_id IS NOT NULL
),
s_num AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY line_no) - 1 AS ordinal FROM setup_typed
),
w_num AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY file_name, line_no) - 1 AS ordinal
    FROM sheet WHERE site_id IS NOT NULL
),
rs AS (
    SELECT coalesce(r.site_id, s.site_id) AS site_id, coalesce(r.ordinal, s.ordinal) AS ordinal,
           r.storage_type_id, r.storage_id, r.tank_name, r.product_name, r.store_name,
           s.capacity, s.diameter, s.max_product, s.high, s.low, s.overfill, s.delivery_limit
    FROM r_num r FULL JOIN s_num s ON r.site_id = s.site_id AND r.ordinal = s.ordinal
),
master AS (
    SELECT coalesce(rs.site_id, w.site_id) AS site_id, rs.storage_type_id, rs.storage_id, rs.tank_name,
           rs.product_name, rs.store_name, rs.capacity, rs.diameter, rs.max_product, rs.high, rs.low,
           rs.overfill, rs.delivery_limit, w.water_level_limit
    FROM rs FULL JOIN w_num w ON rs.site_id = w.site_id AND rs.ordinal = w.ordinal
    UNION ALL
    SELECT site_id, storage_type_id, storage_id, tank_name, product_name, store_name,
           NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM roster WHERE site_id IS NULL
),
limits AS (
    SELECT site_id, storage_type_id, storage_id,
           coalesce(CAST(high AS DOUBLE), 0.0) AS high, coalesce(CAST(low AS DOUBLE), 0.0) AS low,
           coalesce(CAST(delivery_limit AS DOUBLE), 0.0) AS delivery_limit,
           coalesce(water_level_limit, 3.0) AS water_level_limit
    FROM master WHERE site_id IS NOT NULL AND storage_id IS NOT NULL
),
latest AS (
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
per_key AS (
    SELECT site_id, storage_id, storage_type_id,
           min({'high': high, 'low': low, 'delivery_limit': delivery_limit, 'water_level_limit': water_level_limit}) AS l
    FROM limits GROUP BY ALL
)
SELECT s.*, coalesce(p.l.high, 0.0) AS high, coalesce(p.l.low, 0.0) AS low,
       coalesce(p.l.delivery_limit, 0.0) AS delivery_limit, coalesce(p.l.water_level_limit, 3.0) AS water_level_limit
FROM snapshot s LEFT JOIN per_key p
  ON s.site_id = p.site_id AND s.storage_id = p.storage_id AND s.storage_type_id = p.storage_type_id
WHERE s.site_id IS NOT NULL
