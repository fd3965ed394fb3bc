-- uses: rentals_by_genre
SELECT customer_id, rental_id, film_id, title, movie_genre FROM rentals_by_genre
