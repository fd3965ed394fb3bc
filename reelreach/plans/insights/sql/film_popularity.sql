-- uses: movie_table
SELECT film_id, title, movie_genre, count(film_id) AS total_rent FROM movie_table GROUP BY ALL
