-- uses: film_rentals, film_genres
SELECT movie_genre,
       (row_number() OVER (PARTITION BY movie_genre ORDER BY surge DESC, film_id))::INT AS position,
       film_id, rentals, usual_rentals, surge
FROM (
    SELECT film_id,
           count(DISTINCT rental_id) FILTER (days_ago BETWEEN 1 AND 28) AS rentals,
           count(DISTINCT rental_id) FILTER (days_ago BETWEEN 29 AND 7 * 28) / 6 AS usual_rentals,
           (rentals - usual_rentals) / sqrt(usual_rentals + 1) AS surge
    FROM (SELECT *, DATE '2025-10-01' - rental_date::DATE AS days_ago FROM film_rentals)
    GROUP BY film_id
)
JOIN film_genres USING (film_id)
WHERE surge > 0
QUALIFY position <= 5
