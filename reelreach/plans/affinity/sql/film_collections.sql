-- uses: film_also_rented
WITH RECURSIVE voters (film_id, voter) AS (
    SELECT film_id, other_film_id FROM film_also_rented
    UNION SELECT other_film_id, film_id FROM film_also_rented
    UNION SELECT film_id, film_id FROM film_also_rented
), labels (step, voter, label) AS (
    SELECT DISTINCT 0, film_id, film_id FROM voters
    UNION ALL
    SELECT step + 1, film_id, first(label ORDER BY votes DESC, label)
    FROM (SELECT step, film_id, label, count(*) AS votes FROM labels JOIN voters USING (voter) GROUP BY ALL)
    WHERE step < 5
    GROUP BY step, film_id
)
SELECT voter AS film_id, label AS collection_id, count(*) OVER (PARTITION BY label) AS collection_size
FROM labels
WHERE step = 5
