-- uses: top_category
SELECT * FROM top_category ORDER BY customer_id NULLS FIRST, genre_rank LIMIT 4
