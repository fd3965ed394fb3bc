-- Each customer's nine most rented unseen films. After n seen films they are among the first n + 9 of the chart.
-- uses: rental_counts, seen_films
WITH chart AS (
    SELECT *, row_number() OVER (ORDER BY rental_count DESC, title NULLS FIRST, film_id) AS place
    FROM rental_counts JOIN film USING (film_id)
), reach AS (
    SELECT customer_id, unnest(generate_series(1, count(film_id) + 9)) AS place
    FROM (SELECT DISTINCT customer_id FROM rental WHERE customer_id IS NOT NULL)
    LEFT JOIN seen_films USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY place))::INT AS position,
       film_id, title, rental_count
FROM reach JOIN chart USING (place) ANTI JOIN seen_films USING (customer_id, film_id)
QUALIFY position <= 9
