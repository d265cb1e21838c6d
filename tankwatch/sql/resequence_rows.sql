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
numbered AS (
    SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS p,
           count(*) OVER () AS n
    FROM setup_typed
),
kept AS (
    SELECT file_name, line_no, p - CASE WHEN p > 36 THEN 1 ELSE 0 END AS q,
           n - CASE WHEN n > 36 THEN 1 ELSE 0 END AS m
    FROM numbered WHERE p <> 36
)
SELECT file_name, line_no, CAST((((q - 4) % m) + m) % m AS BIGINT) AS ordinal FROM kept
