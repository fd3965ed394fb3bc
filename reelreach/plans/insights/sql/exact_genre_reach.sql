-- The true figures that the reach sketches estimate.
-- uses: checkouts, film_genres
SELECT movie_genre, date_trunc('month', rental_date)::DATE AS rental_month, count(DISTINCT customer_id) AS customers
FROM checkouts JOIN film_genres USING (film_id)
GROUP BY movie_genre, ROLLUP (rental_month)
