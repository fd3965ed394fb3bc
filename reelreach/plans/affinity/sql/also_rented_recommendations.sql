-- uses: seen_films, film_also_rented
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, film_id))::INT AS position,
       film_id, score
FROM (
    SELECT customer_id, other_film_id AS film_id, sum(shared_customers)::BIGINT AS score
    FROM seen_films JOIN film_also_rented USING (film_id)
    GROUP BY customer_id, other_film_id
)
ANTI JOIN seen_films USING (customer_id, film_id)
QUALIFY position <= 3
