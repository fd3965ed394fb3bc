SELECT *, min(id) OVER namesakes AS first_id, count(*) OVER namesakes AS group_size
FROM (
    SELECT kind, id, trim(regexp_replace(lower(name), '[ \t\n\r]+', ' ', 'g'), ' ') AS normal_name
    FROM (
        SELECT 'film' AS kind, film_id AS id, title AS name FROM film
        UNION ALL SELECT 'actor', actor_id, concat(first_name, ' ', last_name) FROM actor
    )
)
WHERE normal_name <> ''
WINDOW namesakes AS (PARTITION BY kind, normal_name)
QUALIFY group_size > 1
