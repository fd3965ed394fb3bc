-- uses: film_rentals
SELECT customer_id, film_id, min(rental_date) AS first_rental, max(rental_date) AS last_rental
FROM film_rentals
WHERE customer_id IS NOT NULL
GROUP BY ALL
