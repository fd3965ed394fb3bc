-- uses: actor_recommendations, title_case
SELECT customer_id,
       max(titled) FILTER (actor_rank = 1) AS actor_movie_1,
       max(titled) FILTER (actor_rank = 2) AS actor_movie_2,
       max(titled) FILTER (actor_rank = 3) AS actor_movie_3
FROM actor_recommendations
JOIN title_case ON id = film_id AND source = 'title'
GROUP BY customer_id
