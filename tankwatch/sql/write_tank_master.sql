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
)
SELECT concat_ws(',',
    coalesce(CASE WHEN regexp_matches(CAST(site_id AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(site_id AS VARCHAR), '"', '""') || '"' ELSE CAST(site_id AS VARCHAR) END, ''),
    coalesce(CASE WHEN regexp_matches(CAST(storage_type_id AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(storage_type_id AS VARCHAR), '"', '""') || '"' ELSE CAST(storage_type_id AS VARCHAR) END, ''),
    coalesce(CASE WHEN regexp_matches(CAST(storage_id AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(storage_id AS VARCHAR), '"', '""') || '"' ELSE CAST(storage_id AS VARCHAR) END, ''),
    coalesce(CASE WHEN regexp_matches(tank_name, '[,"\r\n]') THEN '"' || replace(tank_name, '"', '""') || '"' ELSE tank_name END, ''),
    coalesce(CASE WHEN regexp_matches(product_name, '[,"\r\n]') THEN '"' || replace(product_name, '"', '""') || '"' ELSE product_name END, ''),
    coalesce(CASE WHEN regexp_matches(store_name, '[,"\r\n]') THEN '"' || replace(store_name, '"', '""') || '"' ELSE store_name END, ''),
    coalesce(CASE WHEN regexp_matches(CAST(capacity AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(capacity AS VARCHAR), '"', '""') || '"' ELSE CAST(capacity AS VARCHAR) END, ''),
    coalesce(CASE WHEN regexp_matches(CAST(diameter AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(diameter AS VARCHAR), '"', '""') || '"' ELSE CAST(diameter AS VARCHAR) END, ''),
    coalesce(CASE WHEN regexp_matches(CAST(max_product AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(max_product AS VARCHAR), '"', '""') || '"' ELSE CAST(max_product AS VARCHAR) END, ''),
    coalesce(CASE WHEN regexp_matches(CAST(high AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(high AS VARCHAR), '"', '""') || '"' ELSE CAST(high AS VARCHAR) END, ''),
    coalesce(CASE WHEN regexp_matches(CAST(low AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(low AS VARCHAR), '"', '""') || '"' ELSE CAST(low AS VARCHAR) END, ''),
    coalesce(CASE WHEN regexp_matches(CAST(overfill AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(overfill AS VARCHAR), '"', '""') || '"' ELSE CAST(overfill AS VARCHAR) END, ''),
    coalesce(CASE WHEN regexp_matches(CAST(delivery_limit AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(delivery_limit AS VARCHAR), '"', '""') || '"' ELSE CAST(delivery_limit AS VARCHAR) END, ''),
    coalesce(CASE WHEN regexp_matches(CAST(water_level_limit AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(water_level_limit AS VARCHAR), '"', '""') || '"' ELSE CAST(water_level_limit AS VARCHAR) END, '')) AS line
FROM master
