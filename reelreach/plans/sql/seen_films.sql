-- uses: film_rentals
SELECT DISTINCT customer_id, film_id FROM film_rentals WHERE customer_id IS NOT NULL
