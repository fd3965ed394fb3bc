-- uses: rentals_by_genre
SELECT window_start, window_start + 7 AS window_end, movie_genre, count(*) AS total_rent
FROM (SELECT rental_date::DATE - unnest(range(7))::INT AS window_start, movie_genre FROM rentals_by_genre)
WHERE window_start IS NOT NULL
GROUP BY ALL
