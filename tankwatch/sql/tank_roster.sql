WITH roster AS (
    SELECT u.site_id, u.storage_type_id, u.storage_id, u.name AS tank_name, u.product_name, s.name AS store_name
    FROM (SELECT * FROM storage_units WHERE storage_type_id = 100) u
    RIGHT JOIN sites s ON u.site_id = s.site_id
)
SELECT * FROM roster
