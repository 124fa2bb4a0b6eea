WITH pairs AS (
    -- A vector that is not usable becomes null.
    SELECT pair_id, gallery_id, label,
           [if(len(v) = 64 AND list_count(v) = 64 AND list_sum([abs(x) FOR x IN v]) > 0
               AND isfinite(list_sum(v)), v, NULL)::DOUBLE[] FOR v IN [image_vec, text_vec]] AS usable,
           usable[1] AS image, usable[2] AS caption
    FROM image_pairs
), entries AS (
    SELECT label, unnest(range(64)) AS dimension,
           unnest(caption) / sqrt(list_dot_product(caption, caption)) AS x
    FROM pairs WHERE label IS NOT NULL AND caption IS NOT NULL
), classes AS (
    SELECT label AS class, list(mean ORDER BY dimension) AS direction
    FROM (SELECT label, dimension, avg(x) AS mean FROM entries GROUP BY ALL)
    GROUP BY label HAVING bool_or(mean != 0)
), weighed AS (
    SELECT pair_id, class, exp(list_cosine_similarity(image, direction) / 0.07) AS weight
    FROM pairs, classes WHERE image IS NOT NULL
), softmax AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY pair_id) AS probability FROM weighed
)
SELECT pair_id, first(class ORDER BY probability DESC, class) AS pred_label,
       max(probability) AS confidence, list(probability ORDER BY class) AS probabilities
FROM softmax GROUP BY pair_id
