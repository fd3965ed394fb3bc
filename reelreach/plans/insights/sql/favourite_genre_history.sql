-- uses: rentals_by_genre
WITH monthly AS (
    SELECT customer_id, movie_genre, date_trunc('month', rental_date)::DATE AS rental_month, count(*) AS rentals
    FROM rentals_by_genre
    WHERE customer_id IS NOT NULL AND movie_genre IS NOT NULL AND rental_date IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT customer_id, valid_from, movie_genre, sum(rentals)::BIGINT AS total_rent
    FROM (SELECT DISTINCT customer_id, rental_month AS valid_from FROM monthly)
    JOIN monthly USING (customer_id)
    WHERE rental_month <= valid_from
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY total_rent DESC, movie_genre DESC) = 1
), changes AS (
    SELECT * FROM leaders
    QUALIFY movie_genre IS DISTINCT FROM lag(movie_genre) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       movie_genre, total_rent
FROM changes
