-- uses: seen_films, film_genres
WITH viewers AS (
    SELECT *, count(*) OVER (PARTITION BY movie_genre) AS audience
    FROM (SELECT DISTINCT customer_id, movie_genre FROM seen_films JOIN film_genres USING (film_id))
)
SELECT a.movie_genre, b.movie_genre AS other_genre,
       count(*) AS shared_customers,
       count(*) / a.audience AS confidence,
       count(*) / a.audience * (SELECT count(DISTINCT customer_id) FROM viewers) / b.audience AS lift
FROM viewers a JOIN viewers b ON a.customer_id = b.customer_id AND a.movie_genre <> b.movie_genre
GROUP BY a.movie_genre, b.movie_genre, a.audience, b.audience
