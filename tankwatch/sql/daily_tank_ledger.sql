WITH counted AS (
    SELECT l.site_id, l.storage_id, l.storage_type_id, l.last_updated, max(l.gross_volume) AS volume
    FROM inventory_log l
    JOIN storage_units u USING (site_id, storage_id, storage_type_id)
    WHERE l.storage_type_id <> 102 AND l.last_updated <= TIMESTAMP '2026-03-14 23:59:59'
      AND l.gross_volume BETWEEN 0 AND coalesce(u.gross_storage_volume, 100000)
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(volume) OVER (
        PARTITION BY site_id, storage_id, storage_type_id ORDER BY last_updated) AS before
    FROM counted
),
days AS (
    SELECT site_id, storage_id, storage_type_id, CAST(last_updated AS DATE) AS reading_date,
           arg_min(coalesce(before, volume), last_updated) AS opening,
           count(*) FILTER (round(volume - before, 2) > 500) AS deliveries,
           coalesce(sum(round(volume - before, 2)) FILTER (round(volume - before, 2) > 500), 0) AS delivered,
           arg_max(volume, last_updated) AS closing
    FROM steps
    GROUP BY ALL
)
SELECT site_id, storage_id, storage_type_id, reading_date, round(opening, 2) AS opening, deliveries,
       round(delivered, 2) AS delivered, round(closing, 2) AS closing,
       round(opening + delivered - closing, 2) AS used
FROM days
