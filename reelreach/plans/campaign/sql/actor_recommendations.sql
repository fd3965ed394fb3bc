-- uses: top_actors, actor_film_counts, actor_film_exclusions
SELECT customer_id,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name,
       total_rent, title, film_id, actor_id,
       (dense_rank() OVER most_rented)::INT AS actor_rank
FROM top_actors
JOIN actor_film_counts USING (actor_id)
ANTI JOIN actor_film_exclusions USING (customer_id, film_id)
WINDOW most_rented AS (PARTITION BY customer_id ORDER BY rental_count DESC, title NULLS FIRST)
QUALIFY actor_rank <= 3
