-- Every rental row followed to its film and each of the film's genre links.
SELECT r.*, f.film_id, f.title, c.name AS movie_genre
FROM rental r
LEFT JOIN inventory i USING (inventory_id)
LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN film_category link ON link.film_id = f.film_id
LEFT JOIN category c USING (category_id)
