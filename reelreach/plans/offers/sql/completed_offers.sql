-- uses: movie_recommendations, actor_recommendations, unseen_hits, title_case
WITH slots (customer_id, source, slot, film_id) AS (
    SELECT customer_id, 'genre', 10 * genre_rank + recomendation_order, min(film_id)
    FROM movie_recommendations GROUP BY 1, 3
    UNION ALL SELECT customer_id, 'actor', 100 + actor_rank, min(film_id) FROM actor_recommendations GROUP BY 1, 3
    UNION ALL SELECT customer_id, 'hit', 200 + position, film_id FROM unseen_hits
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY slot))::INT AS position,
       film_id, titled AS title, offer.source
FROM (SELECT DISTINCT ON (customer_id, film_id) * FROM slots ORDER BY slot) offer
JOIN title_case ON id = film_id AND title_case.source = 'title'
WHERE customer_id IS NOT NULL
QUALIFY position <= 9
