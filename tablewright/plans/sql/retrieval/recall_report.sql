WITH pairs AS (
    -- A vector that is not usable becomes null.
    SELECT pair_id, gallery_id, label,
           [if(len(v) = 64 AND list_count(v) = 64 AND list_sum([abs(x) FOR x IN v]) > 0
               AND isfinite(list_sum(v)), v, NULL)::DOUBLE[] FOR v IN [image_vec, text_vec]] AS usable,
           usable[1] AS image, usable[2] AS caption
    FROM image_pairs
), complete AS (
    SELECT * FROM pairs WHERE label IS NOT NULL AND image IS NOT NULL AND caption IS NOT NULL
), cosines AS (
    SELECT q.gallery_id, q.pair_id AS query_id, q.label, m.pair_id AS match_id, m.label AS match_label,
           unnest(['text_to_image', 'image_to_text']) AS direction,
           unnest([list_cosine_similarity(q.caption, m.image),
                   list_cosine_similarity(q.image, m.caption)]) AS cosine
    FROM complete q JOIN complete m USING (gallery_id)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY direction, query_id ORDER BY round(cosine, 9) DESC, match_id) AS place
    FROM cosines WHERE cosine IS NOT NULL
)
SELECT gallery_id, count(DISTINCT query_id) AS n_pairs,
       count(DISTINCT query_id) FILTER (
           direction = 'image_to_text' AND place <= 1 AND label = match_label) / n_pairs AS i2t_at_1,
       count(DISTINCT query_id) FILTER (
           direction = 'image_to_text' AND place <= 5 AND label = match_label) / n_pairs AS i2t_at_5,
       count(DISTINCT query_id) FILTER (
           direction = 'text_to_image' AND place <= 1 AND label = match_label) / n_pairs AS t2i_at_1,
       count(DISTINCT query_id) FILTER (
           direction = 'text_to_image' AND place <= 5 AND label = match_label) / n_pairs AS t2i_at_5,
       (i2t_at_1 + t2i_at_1) / 2 AS mean_at_1, (i2t_at_5 + t2i_at_5) / 2 AS mean_at_5
FROM ranked GROUP BY gallery_id
