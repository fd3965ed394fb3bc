-- uses: costar_links
WITH RECURSIVE shares AS (
    SELECT actor_id, costar_id, weight / sum(weight) OVER (PARTITION BY actor_id) AS share FROM costar_links
), nodes AS (
    SELECT actor_id, count(costar_id) AS costars, count(*) OVER () AS n
    FROM actor LEFT JOIN costar_links USING (actor_id)
    GROUP BY actor_id
), scores (step, actor_id, costars, n, score) AS (
    SELECT 0, actor_id, costars, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, actor_id, costars, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(sum(score) FILTER (costars = 0) OVER (), 0) / n)
    FROM scores
    LEFT JOIN (
        SELECT costar_id AS actor_id, sum(score * share) AS received
        FROM scores JOIN shares USING (actor_id)
        GROUP BY costar_id
    ) USING (actor_id)
    WHERE step < 10
)
SELECT actor_id, costars, score FROM scores WHERE step = 10
