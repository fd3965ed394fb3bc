-- uses: rentals_by_genre
SELECT date_trunc('month', rental_date)::DATE AS rental_month,
       count(*) FILTER (last_update IS NULL OR last_update < TIMESTAMP '2025-12-01') AS rows_before,
       count(*) AS rows_after,
       rows_after > rows_before AS touched
FROM rentals_by_genre
GROUP BY rental_month
