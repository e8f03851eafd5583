-- Every pair of vectors with one label is compared.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND list_bool_and([isfinite(x) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable AS a JOIN usable AS b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reachable JOIN links ON one = reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reachable
GROUP BY vec_id
