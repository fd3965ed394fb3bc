-- uses: film_genres, film_credits
SELECT r.*,
       CASE
           WHEN r.customer_id IS NULL THEN 'no_customer'
           WHEN r.rental_date IS NULL THEN 'no_date'
           WHEN i.inventory_id IS NULL THEN 'no_copy'
           WHEN f.film_id IS NULL THEN 'no_film'
           WHEN f.film_id NOT IN (SELECT film_id FROM film_genres) THEN 'no_genre'
           WHEN f.film_id NOT IN (SELECT film_id FROM film_credits) THEN 'no_actor'
       END AS reason
FROM rental r
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
WHERE reason IS NOT NULL
