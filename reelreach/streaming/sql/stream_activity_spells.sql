SELECT customer_id, min(rental_date) AS first_rental, max(rental_date) AS last_rental, count(*) AS total_rent
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY rental_date) AS spell
    FROM (
        SELECT customer_id, rental_date,
               rental_date > lag(rental_date) OVER in_order + INTERVAL 720 HOURS AS after_pause
        FROM rental
        WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
        WINDOW in_order AS (PARTITION BY customer_id ORDER BY rental_date)
    )
)
GROUP BY customer_id, spell
