-- uses: movie_table, movie_recommendations
SELECT customer_id, film_id FROM movie_table
UNION
SELECT customer_id, film_id FROM movie_recommendations
