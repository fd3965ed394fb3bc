-- uses: film_rentals
SELECT film_id, count(*) AS rentals, sum(count(*)) OVER () AS all_rentals
FROM film_rentals
GROUP BY film_id
