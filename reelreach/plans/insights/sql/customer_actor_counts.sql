-- uses: actor_info
SELECT customer_id, actor_id, first_name, last_name, count(*) AS total_rent, max(rental_date) AS latest_rental_date
FROM actor_info
GROUP BY ALL
