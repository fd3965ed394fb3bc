WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.98
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT r.vec_id, other_id FROM reachable r JOIN links ON links.vec_id = reached
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = r.vec_id) AS n_links,
       min(reached) AS component_id,
       vec_id = min(reached) AS kept
FROM reachable r
GROUP BY vec_id
