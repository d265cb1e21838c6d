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
)
SELECT coalesce(r.site_id, s.site_id) AS site_id, CAST(coalesce(r.ordinal, s.ordinal) AS INTEGER) AS ordinal,
       r.storage_id, r.tank_name, s.line_no, s.capacity
FROM r_num r FULL JOIN s_num s ON r.site_id = s.site_id AND r.ordinal = s.ordinal
