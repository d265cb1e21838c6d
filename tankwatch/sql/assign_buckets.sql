WITH b AS (
    SELECT site_id, storage_id, storage_type_id, last_updated,
           date_trunc('hour', last_updated)
             + to_minutes(CAST(floor(minute(last_updated) / 15) * 15 AS BIGINT)) AS bucket_start
    FROM inventory_log
)
SELECT site_id, storage_id, storage_type_id, last_updated, bucket_start,
       bucket_start + INTERVAL 15 MINUTE AS bucket_end,
       bucket_start - INTERVAL 15 MINUTE AS prev_bucket_start,
       bucket_start + INTERVAL 15 MINUTE AS next_bucket_start
FROM b
