SELECT * FROM inventory_log WHERE storage_type_id IS NOT NULL AND storage_type_id NOT IN (102)
