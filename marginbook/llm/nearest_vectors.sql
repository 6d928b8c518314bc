WITH scaled AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           list_dot_product(q.components, v.components)::BIGINT AS score
    FROM scaled q JOIN scaled v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
