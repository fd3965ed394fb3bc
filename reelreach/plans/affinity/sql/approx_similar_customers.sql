-- uses: seen_films
WITH history AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS films FROM seen_films QUALIFY films >= 5)
SELECT a.customer_id, b.customer_id AS other_customer_id,
       count(*) AS shared_films,
       count(*) / (a.films + b.films - count(*)) AS similarity
FROM history a JOIN history b ON a.film_id = b.film_id AND a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.films, b.films
HAVING similarity >= 0.5
