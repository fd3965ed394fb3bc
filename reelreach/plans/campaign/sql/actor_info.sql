SELECT r.customer_id, r.rental_id, r.rental_date, f.film_id, f.title, a.actor_id, a.first_name, a.last_name
FROM rental r
LEFT JOIN inventory i USING (inventory_id)
LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN film_actor link ON link.film_id = f.film_id
LEFT JOIN actor a ON a.actor_id = link.actor_id
