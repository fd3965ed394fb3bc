-- uses: actor_info
SELECT film_id, actor_id, title, count(DISTINCT rental_id) AS rental_count FROM actor_info GROUP BY ALL
