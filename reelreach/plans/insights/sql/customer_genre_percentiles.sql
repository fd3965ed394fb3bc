-- uses: genre_count
SELECT customer_id, movie_genre, total_rent, share_above,
       greatest((200 * above + rivals) // (2 * rivals), 1)::DOUBLE AS percentile
FROM (
    SELECT *,
           percent_rank() OVER by_rentals AS share_above,
           rank() OVER by_rentals - 1 AS above,
           greatest(count(*) OVER (PARTITION BY movie_genre) - 1, 1) AS rivals
    FROM genre_count
    WHERE customer_id IS NOT NULL AND movie_genre IS NOT NULL
    WINDOW by_rentals AS (PARTITION BY movie_genre ORDER BY total_rent DESC)
)
