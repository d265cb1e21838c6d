SELECT *, row_number() OVER (ORDER BY site_id, storage_type_id, storage_id) - 1 AS ordinal
FROM storage_units
