WITH entries AS (
    SELECT vec_id, unnest(range(64)) AS dimension, unnest(embedding)::DOUBLE AS x FROM embeddings
    WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64
)
SELECT a.dimension AS dim_i, b.dimension AS dim_j, sum(a.x * b.x) AS dot, avg(a.x) AS mean_i,
       covar_pop(a.x, b.x) AS covariance, sqrt(sum((a.x - b.x) ^ 2)) AS distance
FROM entries a JOIN entries b USING (vec_id) GROUP BY ALL
