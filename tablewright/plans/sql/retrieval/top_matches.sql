WITH pairs AS (
    -- A vector that is not usable becomes null.
    SELECT pair_id, gallery_id, label,
           [if(len(v) = 64 AND list_count(v) = 64 AND list_sum([abs(x) FOR x IN v]) > 0
               AND isfinite(list_sum(v)), v, NULL)::DOUBLE[] FOR v IN [image_vec, text_vec]] AS usable,
           usable[1] AS image, usable[2] AS caption
    FROM image_pairs
), cosines AS (
    SELECT q.gallery_id, q.pair_id AS query_id, q.label, m.pair_id AS match_id, m.label AS match_label,
           unnest(['text_to_image', 'image_to_text']) AS direction,
           unnest([list_cosine_similarity(q.caption, m.image),
                   list_cosine_similarity(q.image, m.caption)]) AS cosine
    FROM pairs q JOIN pairs m USING (gallery_id)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY direction, query_id ORDER BY round(cosine, 9) DESC, match_id) AS place
    FROM cosines WHERE cosine IS NOT NULL
)
SELECT direction, query_id, place, match_id, match_label, round(cosine, 4) AS similarity
FROM ranked WHERE place <= 3
