-- uses: unseen_genre_films
SELECT * EXCLUDE (total_watched), (dense_rank() OVER least_rented)::INT AS recomendation_order, total_watched
FROM unseen_genre_films
WINDOW least_rented AS (PARTITION BY customer_id, genre_rank ORDER BY total_watched, movie NULLS FIRST)
QUALIFY recomendation_order <= 3
