-- uses: seen_films
WITH audience AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS viewers FROM seen_films)
SELECT film_id,
       (row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, other_film_id))::INT AS position,
       other_film_id, shared_customers, similarity
FROM (
    SELECT a.film_id, b.film_id AS other_film_id,
           count(*) AS shared_customers,
           count(*) / (a.viewers + b.viewers - count(*)) AS similarity
    FROM audience a JOIN audience b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id
    GROUP BY a.film_id, b.film_id, a.viewers, b.viewers
    HAVING count(*) >= 3
)
QUALIFY position <= 10
