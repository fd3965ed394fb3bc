SELECT * FROM rental WHERE last_update IS NULL OR last_update < TIMESTAMP '2025-12-01'
