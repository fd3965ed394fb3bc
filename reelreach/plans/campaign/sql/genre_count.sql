-- uses: movie_table
SELECT customer_id, movie_genre, count(*) AS total_rent FROM movie_table GROUP BY ALL
