-- uses: film_credits, rental_counts
SELECT a.actor_id, b.actor_id AS other_actor_id,
       count(*) AS shared_films,
       coalesce(sum(rental_count), 0)::BIGINT AS rentals
FROM film_credits a JOIN film_credits b USING (film_id) LEFT JOIN rental_counts USING (film_id)
WHERE a.actor_id < b.actor_id
GROUP BY 1, 2
HAVING count(*) >= 2
