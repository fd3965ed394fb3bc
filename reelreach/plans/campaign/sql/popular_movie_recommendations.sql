-- uses: unseen_genre_films
SELECT * EXCLUDE (total_watched), (dense_rank() OVER most_rented)::INT AS recomendation_order, total_watched
FROM unseen_genre_films
WINDOW most_rented AS (PARTITION BY customer_id, genre_rank ORDER BY total_watched DESC, movie NULLS FIRST)
QUALIFY recomendation_order <= 3
