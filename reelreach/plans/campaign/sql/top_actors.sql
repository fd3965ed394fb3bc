-- uses: customer_actor_counts
SELECT * EXCLUDE (latest_rental_date)
FROM customer_actor_counts
QUALIFY 1 = rank() OVER (
    PARTITION BY customer_id
    ORDER BY total_rent DESC, latest_rental_date DESC NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST
)
