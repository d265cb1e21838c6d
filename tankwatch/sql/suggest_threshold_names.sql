WITH units AS (
    SELECT s.name AS store_name, u.manifold_id,
           array_to_string(list_transform(regexp_extract_all(u.product_name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS product_name
    FROM storage_units u JOIN sites s USING (site_id)
    WHERE u.storage_type_id <> 102
),
audit AS (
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
),
names AS (
    SELECT *, regexp_replace(store_name, '[^0-9]', '', 'g') AS digits,
           regexp_replace(lower(store_name), '\s+', '', 'g') AS store,
           regexp_replace(lower(product_name), '\s+', '', 'g') AS product
    FROM audit
),
pairs AS (
    SELECT m.store_name, m.product_name,
           levenshtein(m.store, u.store) + levenshtein(m.product, u.product) AS edits,
           u.store_name AS suggested_store, u.product_name AS suggested_product, u.warning_level
    FROM names m JOIN names u ON m.digits = u.digits
    WHERE m.problem = 'missing' AND u.problem <> 'missing'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY store_name, product_name ORDER BY edits, suggested_store, suggested_product, warning_level) AS r
    FROM pairs WHERE edits <= 3
)
SELECT a.store_name, a.product_name, r.suggested_store, r.suggested_product, r.warning_level,
       CAST(r.edits AS INTEGER) AS edits
FROM audit a
LEFT JOIN ranked r ON r.r = 1 AND a.store_name = r.store_name AND a.product_name = r.product_name
WHERE a.problem = 'missing'
