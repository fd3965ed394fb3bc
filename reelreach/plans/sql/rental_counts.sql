-- uses: film_rentals
SELECT film_id, count(DISTINCT rental_id) AS rental_count FROM film_rentals GROUP BY film_id
