SELECT site_id, storage_id, storage_type_id,
       array_to_string(list_transform(regexp_extract_all(name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS tank_name,
       array_to_string(list_transform(regexp_extract_all(product_name, '\S+'), lambda w: CASE WHEN length(w) > 2 THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), ' ') AS product_name
FROM storage_units
