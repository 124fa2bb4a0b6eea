WITH entries AS (
    SELECT vec_id, unnest(range(64)) AS dimension, unnest(embedding)::DOUBLE AS x FROM embeddings
    WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64
), scaled AS (
    SELECT *, (x - avg(x) OVER d) / (stddev_pop(x) OVER d + 1e-8) AS z
    FROM entries WINDOW d AS (PARTITION BY dimension)
)
SELECT vec_id, avg(x) AS row_mean, sqrt(sum(x * x)) AS norm, sqrt(sum(z * z)) AS z_norm,
       list(z ORDER BY dimension) AS z_scores
FROM scaled GROUP BY vec_id
