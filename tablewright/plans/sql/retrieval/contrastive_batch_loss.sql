WITH pairs AS (
    -- A vector that is not usable becomes null.
    SELECT pair_id, gallery_id, label,
           [if(len(v) = 64 AND list_count(v) = 64 AND list_sum([abs(x) FOR x IN v]) > 0
               AND isfinite(list_sum(v)), v, NULL)::DOUBLE[] FOR v IN [image_vec, text_vec]] AS usable,
           usable[1] AS image, usable[2] AS caption
    FROM image_pairs
), batches AS (
    SELECT *, (row_number() OVER (PARTITION BY gallery_id ORDER BY pair_id) - 1) // 32 AS batch_id
    FROM pairs WHERE image IS NOT NULL AND caption IS NOT NULL
), weighed AS (
    SELECT gallery_id, batch_id, i.pair_id AS image_id, t.pair_id AS text_id,
           exp(list_cosine_similarity(i.image, t.caption) / 0.07) AS weight
    FROM batches i JOIN batches t USING (gallery_id, batch_id)
), own AS (
    SELECT *, -ln(weight / sum(weight) OVER (PARTITION BY image_id)) AS image_term,
           -ln(weight / sum(weight) OVER (PARTITION BY text_id)) AS text_term
    FROM weighed QUALIFY image_id = text_id
)
SELECT gallery_id, batch_id, count(*) AS n_pairs, avg(image_term) AS image_loss,
       avg(text_term) AS text_loss, (image_loss + text_loss) / 2 AS loss
FROM own GROUP BY gallery_id, batch_id
