SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY rentals) - 1) // count(*) OVER ())::INT AS frequency_score,
       CASE WHEN last_rental IS NOT NULL
            THEN 1 + 5 * (rank() OVER (ORDER BY last_rental NULLS LAST) - 1) // count(last_rental) OVER ()
       END::INT AS recency_score
FROM (
    SELECT customer_id,
           count(DISTINCT rental_id) AS rentals,
           count(DISTINCT film.film_id) AS films,
           min(rental_date) AS first_rental,
           max(rental_date) AS last_rental
    FROM rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
