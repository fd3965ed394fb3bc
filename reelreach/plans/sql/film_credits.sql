SELECT DISTINCT film_id, actor_id FROM film JOIN film_actor USING (film_id) JOIN actor USING (actor_id)
