-- uses: film_rentals
SELECT DISTINCT customer_id, rental_date, film_id
FROM film_rentals
WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
