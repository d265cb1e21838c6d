WITH doc AS (
    SELECT html FROM published_docs
    WHERE title = 'Inventory snapshot - district 1'
    ORDER BY doc_seq DESC LIMIT 1
),
records AS (
    SELECT string_split(r, '|') AS f
    FROM (SELECT unnest(regexp_extract_all(html, '<span>([^\r\n]*?)</span>', 1)) AS r FROM doc)
    WHERE len(string_split(r, '|')) = 10
),
snapshot AS (
    SELECT TRY_CAST(NULLIF(f[1], 'None') AS BIGINT) AS site_id,
           TRY_CAST(NULLIF(f[2], 'None') AS INTEGER) AS storage_id,
           TRY_CAST(NULLIF(f[3], 'None') AS INTEGER) AS storage_type_id,
           TRY_CAST(NULLIF(f[4], 'None') AS DOUBLE) AS gross_volume,
           TRY_CAST(NULLIF(f[5], 'None') AS DOUBLE) AS ullage,
           TRY_CAST(NULLIF(f[6], 'None') AS DOUBLE) AS gross_water_volume,
           TRY_CAST(NULLIF(f[7], 'None') AS TIMESTAMP) AS last_updated,
           NULLIF(f[8], 'None') AS tank_name,
           NULLIF(f[9], 'None') AS product_name,
           NULLIF(f[10], 'None') AS store_name
    FROM records
),
projected AS (
    SELECT site_id, storage_id, storage_type_id, store_name,
           array_to_string(list_transform(regexp_extract_all(tank_name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS tank_name,
           array_to_string(list_transform(regexp_extract_all(product_name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS product_name,
           CAST(trunc(gross_volume) AS BIGINT) AS gross_volume,
           CAST(trunc(ullage) AS BIGINT) AS ullage,
           last_updated
    FROM snapshot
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
SELECT store_name, min(last_updated) AS last_update,
       strftime(min(last_updated), '%I:%M %p') AS last_update_time,
       strftime(min(last_updated), '%b %d, ''%y') AS last_update_date,
       coalesce(CAST(min(last_updated) AS DATE) <> DATE '2026-03-14', true) AS date_expired,
       coalesce(min(last_updated) + INTERVAL 17 MINUTE < TIMESTAMP '2026-03-14 23:59:59', true) AS time_expired,
       coalesce(list({'site_id': site_id, 'storage_id': storage_id, 'storage_type_id': storage_type_id, 'tank_name': tank_name, 'product_name': product_name, 'gross_volume': gross_volume, 'ullage': ullage, 'last_updated': last_updated, 'tank_low': tank_low} ORDER BY storage_type_id NULLS FIRST, storage_id NULLS FIRST, site_id NULLS FIRST, tank_name NULLS FIRST, product_name NULLS FIRST, gross_volume NULLS FIRST, ullage NULLS FIRST, last_updated NULLS FIRST, tank_low NULLS FIRST) FILTER (WHERE site_id IS NOT NULL), []) AS tanks
FROM flagged GROUP BY store_name
