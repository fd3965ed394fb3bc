SELECT DISTINCT film_id, name AS movie_genre
FROM film JOIN film_category USING (film_id) JOIN category USING (category_id)
WHERE name IS NOT NULL
