-- uses: rentals_by_genre
SELECT *,
       CASE previous_rent WHEN 0 THEN 'inserted' WHEN total_rent THEN 'unchanged' ELSE 'updated' END AS action
FROM (
    SELECT customer_id, movie_genre,
           count(*) FILTER (last_update IS NULL OR last_update < TIMESTAMP '2025-12-01') AS previous_rent,
           count(*) AS total_rent
    FROM rentals_by_genre
    GROUP BY ALL
)
