-- Every rented film of a favourite genre that the customer has not rented.
-- uses: movie_table, top_category, film_popularity
SELECT fav.customer_id, movie_genre, genre_rank, title AS movie, chart.film_id, chart.total_rent AS total_watched
FROM top_category fav
JOIN film_popularity chart USING (movie_genre)
ANTI JOIN (SELECT customer_id, film_id FROM movie_table) seen USING (customer_id, film_id)
