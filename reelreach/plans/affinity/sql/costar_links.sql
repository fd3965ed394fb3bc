-- Both directions of every pair of actors with a joint film.
-- uses: film_credits
SELECT a.actor_id, b.actor_id AS costar_id, count(*) AS weight
FROM film_credits a JOIN film_credits b ON a.film_id = b.film_id AND a.actor_id <> b.actor_id
GROUP BY ALL
