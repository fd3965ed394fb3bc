-- uses: movie_recommendations, actor_recommendations
SELECT customer_id, film_id, 'genre' AS source FROM movie_recommendations WHERE customer_id IS NOT NULL
UNION
SELECT customer_id, film_id, 'actor' FROM actor_recommendations WHERE customer_id IS NOT NULL
