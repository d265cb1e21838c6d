WITH sheet_tokens AS (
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
)
SELECT * FROM sheet
