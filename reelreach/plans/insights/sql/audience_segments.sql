-- uses: top_category
WITH audience AS (
    SELECT max(movie_genre) FILTER (genre_rank = 1) AS first_genre,
           max(movie_genre) FILTER (genre_rank = 2) AS second_genre
    FROM top_category
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT level, first_genre, second_genre, count(*) AS customers, count(*) / (SELECT count(*) FROM audience) AS share
FROM (
    SELECT 'pair' AS level, first_genre, second_genre FROM audience
    UNION ALL SELECT 'first', first_genre, NULL FROM audience
    UNION ALL SELECT 'second', NULL, second_genre FROM audience
    UNION ALL SELECT 'all', NULL, NULL FROM audience
)
GROUP BY 1, 2, 3
