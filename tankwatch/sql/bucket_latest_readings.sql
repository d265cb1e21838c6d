WITH b AS (
    SELECT *, date_trunc('hour', last_updated)
             + to_minutes(CAST(floor(minute(last_updated) / 15) * 15 AS BIGINT)) AS bucket_start
    FROM inventory_log
    WHERE site_id IS NOT NULL AND storage_id IS NOT NULL AND storage_type_id IS NOT NULL
      AND last_updated IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY bucket_start, site_id, storage_id, storage_type_id
        ORDER BY last_updated DESC, gross_volume DESC NULLS LAST, ullage DESC NULLS LAST,
                 gross_water_volume DESC NULLS LAST, water_level DESC NULLS LAST) AS r
    FROM b
)
SELECT bucket_start, bucket_start + INTERVAL 15 MINUTE AS bucket_end, site_id, storage_id,
       storage_type_id, last_updated, gross_volume, ullage, gross_water_volume, water_level
FROM ranked WHERE r = 1
