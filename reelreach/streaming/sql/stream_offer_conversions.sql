-- uses: past_offers, film_rentals
SELECT customer_id, film_id, if(strategy = 'actor', 'actor', 'genre') AS source, min(rental_date) AS converted_at
FROM past_offers JOIN film_rentals USING (customer_id, film_id)
WHERE strategy <> 'most_rented' AND rental_date >= TIMESTAMP '2025-10-01' AND rental_date < TIMESTAMP '2025-10-31'
GROUP BY ALL
