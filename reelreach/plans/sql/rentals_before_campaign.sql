SELECT * FROM rental WHERE rental_date < TIMESTAMP '2025-10-01'
