-- uses: costar_links, film_credits
WITH RECURSIVE star AS (
    SELECT actor_id FROM actor LEFT JOIN film_credits USING (actor_id)
    GROUP BY actor_id
    ORDER BY count(film_id) DESC, actor_id
    LIMIT 1
), reached (actor_id, distance) USING KEY (actor_id) AS (
    SELECT actor_id, 0 FROM star
    UNION ALL
    SELECT DISTINCT costar_id, distance + 1
    FROM reached JOIN costar_links USING (actor_id)
    WHERE costar_id NOT IN (SELECT actor_id FROM recurring.reached)
)
SELECT actor_id, (FROM star) AS star_id, distance FROM actor LEFT JOIN reached USING (actor_id)
