WITH tanks AS (
    SELECT u.site_id, u.storage_id, u.storage_type_id, s.name AS store_name, coalesce(u.gross_storage_volume, 100000) AS capacity,
           array_to_string(list_transform(regexp_extract_all(u.name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS tank_name,
           array_to_string(list_transform(regexp_extract_all(u.product_name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS product_name
    FROM storage_units u JOIN sites s USING (site_id)
    WHERE u.storage_type_id <> 102
),
levelled AS (
    SELECT t.*, CASE WHEN t.store_name = 'Northway 25' AND (contains(tank_name, '1') OR contains(tank_name, '2'))
                     THEN 0 ELSE coalesce(w.warning_level, 0) END AS first_level
    FROM tanks t
    LEFT JOIN warning_thresholds w ON t.store_name = w.store_name AND t.product_name = w.product_name
),
events AS (
    SELECT site_id, storage_id, storage_type_id, last_updated AS since, max(gross_volume) AS volume, NULL AS level
    FROM inventory_log l JOIN levelled t USING (site_id, storage_id, storage_type_id)
    WHERE last_updated <= TIMESTAMP '2026-03-14 23:59:59' AND gross_volume BETWEEN 0 AND capacity
    GROUP BY ALL
    UNION ALL
    SELECT site_id, storage_id, storage_type_id, edited_at, NULL,
           arg_max(TRY_CAST(trim(warning_level, ' ') AS INTEGER), edit_id)
    FROM threshold_edits
    WHERE regexp_matches(warning_level, '^ *[0-9]+ *$') AND TRY_CAST(trim(warning_level, ' ') AS INTEGER) IS NOT NULL
      AND edited_at <= TIMESTAMP '2026-03-14 23:59:59'
    GROUP BY ALL
),
instants AS (
    SELECT site_id, storage_id, storage_type_id, since, max(volume) AS volume, max(level) AS level
    FROM events GROUP BY ALL
),
held AS (
    SELECT site_id, storage_id, storage_type_id, since,
           last_value(volume IGNORE NULLS) OVER tank AS volume, last_value(level IGNORE NULLS) OVER tank AS level
    FROM instants
    WINDOW tank AS (PARTITION BY site_id, storage_id, storage_type_id ORDER BY since)
),
states AS (
    SELECT h.*, coalesce(trunc(volume) <= coalesce(level, first_level), false) AS low
    FROM held h JOIN levelled USING (site_id, storage_id, storage_type_id)
),
-- A low period is numbered by the states before it that were not low; the next of those ends it.
numbered AS (
    SELECT *, count(*) FILTER (NOT low) OVER (
        PARTITION BY site_id, storage_id, storage_type_id ORDER BY since) AS period
    FROM states
)
SELECT site_id, storage_id, storage_type_id, min(since) FILTER (low) AS low_from,
       (SELECT min(n.since) FROM numbered n
        WHERE n.site_id = p.site_id AND n.storage_id = p.storage_id AND n.storage_type_id = p.storage_type_id
          AND NOT n.low AND n.period = p.period + 1) AS low_until,
       min(volume) FILTER (low) AS lowest_volume
FROM numbered p
GROUP BY site_id, storage_id, storage_type_id, period
HAVING bool_or(low)
