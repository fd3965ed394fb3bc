-- uses: movie_table
SELECT *,
       row_number() OVER (
           PARTITION BY customer_id ORDER BY total_rent DESC, movie_genre DESC NULLS LAST
       )::INT AS genre_rank
FROM (
    SELECT customer_id, lower(rtrim(movie_genre, ' ')) AS movie_genre, count(*) AS total_rent
    FROM movie_table
    GROUP BY 1, 2
)
QUALIFY genre_rank <= 2
