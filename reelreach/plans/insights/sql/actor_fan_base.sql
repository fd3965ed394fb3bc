-- uses: film_credits, film_rentals, top_actors
SELECT a.actor_id,
       count(DISTINCT c.film_id) AS films,
       count(DISTINCT r.rental_id) AS rentals,
       count(DISTINCT r.customer_id) AS customers,
       (SELECT count(t.customer_id) FROM top_actors t WHERE t.actor_id = a.actor_id) AS fans
FROM actor a
LEFT JOIN film_credits c ON c.actor_id = a.actor_id
LEFT JOIN film_rentals r ON r.film_id = c.film_id
GROUP BY a.actor_id
