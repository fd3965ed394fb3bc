-- uses: checkouts
WITH twos AS (
    SELECT customer_id, rental_date, a.film_id AS film_1, b.film_id AS film_2
    FROM checkouts a JOIN checkouts b USING (customer_id, rental_date)
    WHERE a.film_id < b.film_id
)
SELECT film_1, film_2, film_3, count(*) AS checkouts, count(DISTINCT customer_id) AS customers
FROM (
    SELECT twos.*, film_id AS film_3 FROM twos JOIN checkouts USING (customer_id, rental_date) WHERE film_2 < film_id
    UNION ALL
    SELECT *, NULL FROM twos
)
GROUP BY film_1, film_2, film_3
HAVING count(*) >= 2
