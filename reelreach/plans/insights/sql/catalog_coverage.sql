-- uses: film_genres, film_rentals, movie_recommendations
SELECT movie_genre,
       count(film_id) AS films,
       count(*) FILTER (film_id IN (SELECT film_id FROM inventory)) AS stocked_films,
       count(*) FILTER (film_id IN (SELECT film_id FROM film_rentals)) AS rented_films,
       count(*) FILTER (
           film_id IN (SELECT film_id FROM movie_recommendations WHERE customer_id IS NOT NULL)
       ) AS offered_films
FROM (SELECT DISTINCT name AS movie_genre FROM category WHERE name IS NOT NULL)
LEFT JOIN film_genres USING (movie_genre)
GROUP BY movie_genre
