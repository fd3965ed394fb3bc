-- uses: costar_links
WITH RECURSIVE circles (actor_id, component_id) USING KEY (actor_id) AS (
    SELECT actor_id, actor_id FROM actor
    UNION ALL
    SELECT link.costar_id, min(changed.component_id)
    FROM circles changed
    JOIN costar_links link ON link.actor_id = changed.actor_id
    JOIN recurring.circles known ON known.actor_id = link.costar_id AND known.component_id > changed.component_id
    GROUP BY link.costar_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM circles
