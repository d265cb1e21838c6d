WITH units AS (
    SELECT s.name AS store_name, u.manifold_id,
           array_to_string(list_transform(regexp_extract_all(u.product_name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS product_name
    FROM storage_units u JOIN sites s USING (site_id)
    WHERE u.storage_type_id <> 102
)
SELECT store_name, product_name, 'missing' AS problem, count(*) AS units, CAST(NULL AS INTEGER) AS warning_level
FROM units u
WHERE manifold_id IS NULL
  AND NOT EXISTS (SELECT 1 FROM warning_thresholds w
                  WHERE w.store_name = u.store_name AND w.product_name = u.product_name)
GROUP BY store_name, product_name
UNION ALL
SELECT store_name, product_name,
       CASE WHEN EXISTS (SELECT 1 FROM sites s WHERE s.name = w.store_name) THEN 'unused' ELSE 'unknown store' END,
       0, warning_level
FROM warning_thresholds w
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.store_name = w.store_name AND u.product_name = w.product_name)
