-- uses: top_category, customer_genre_shares
SELECT t.customer_id, t.movie_genre, t.total_rent, s.percentage
FROM top_category t
LEFT JOIN customer_genre_shares s ON s.customer_id = t.customer_id AND s.movie_genre IS NOT DISTINCT FROM t.movie_genre
WHERE t.genre_rank = 2
