-- uses: genre_count
SELECT *,
       row_number() OVER (
           PARTITION BY customer_id ORDER BY total_rent DESC, movie_genre DESC NULLS LAST
       )::INT AS genre_rank
FROM genre_count
QUALIFY genre_rank <= 2
