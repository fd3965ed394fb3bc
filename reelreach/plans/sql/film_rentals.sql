-- Rental rows whose copy is of a known film.
SELECT rental.*, film_id FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
