-- uses: genre_count, top_category
WITH weighted AS (
    SELECT g.*, greatest((SELECT count(*) FROM top_category t WHERE t.customer_id = g.customer_id), 1) AS weight
    FROM genre_count g
), standing AS (
    SELECT customer_id, movie_genre,
           coalesce(sum(weight) OVER (
               PARTITION BY movie_genre ORDER BY total_rent RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ), 0) AS above,
           greatest(sum(weight) OVER (PARTITION BY movie_genre) - 1, 1) AS rivals
    FROM weighted
)
SELECT customer_id, movie_genre, total_rent, greatest((200 * above + rivals) // (2 * rivals), 1)::DOUBLE AS percentile
FROM top_category
JOIN standing USING (customer_id, movie_genre)
WHERE genre_rank = 1
