-- uses: checkouts
WITH visits AS (SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY rental_date) AS visit FROM checkouts)
SELECT a.film_id,
       (row_number() OVER (PARTITION BY a.film_id ORDER BY count(*) DESC, b.film_id))::INT AS position,
       b.film_id AS next_film_id,
       count(*) AS transitions
FROM visits a JOIN visits b ON b.customer_id = a.customer_id AND b.visit = a.visit + 1 AND b.film_id <> a.film_id
GROUP BY a.film_id, b.film_id
HAVING count(*) >= 2
QUALIFY position <= 3
