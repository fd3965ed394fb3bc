-- uses: film_rentals, film_genres
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY movie_genre, rental_month ORDER BY rentals DESC, film_id))::INT AS place
    FROM (
        SELECT movie_genre, date_trunc('month', rental_date)::DATE AS rental_month, film_id,
               count(DISTINCT rental_id) AS rentals
        FROM film_rentals JOIN film_genres USING (film_id)
        WHERE rental_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this.movie_genre, this.rental_month, this.place AS position, this.film_id, this.rentals,
       earlier.place AS previous_position
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.movie_genre = this.movie_genre
    AND earlier.film_id = this.film_id
    AND earlier.rental_month = this.rental_month - INTERVAL 1 MONTH
WHERE this.place <= 10
