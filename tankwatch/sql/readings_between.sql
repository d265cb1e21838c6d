SELECT * FROM inventory_log
WHERE last_updated >= TIMESTAMP '2026-03-14 00:00:00' AND last_updated < TIMESTAMP '2026-03-15 00:00:00'
