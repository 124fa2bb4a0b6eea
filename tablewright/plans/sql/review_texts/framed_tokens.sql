WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\s\v\x{85}\p{Z}]+') AS tokens FROM reviews
), occurrences AS (
    SELECT review_id, unnest(range(len(tokens))) AS turn, unnest(tokens) AS token FROM texts
), vocabulary AS (
    SELECT token, 3 + row_number() OVER (ORDER BY count(*) DESC, min((review_id, turn))) AS token_id
    FROM occurrences GROUP BY token
), encoded AS (
    SELECT review_id, list(token_id ORDER BY turn) AS ids
    FROM occurrences LEFT JOIN vocabulary USING (token) GROUP BY review_id
)
SELECT review_id, list_resize(list_concat([1], ids, [2]), 10, 0) AS input_ids,
       [(id != 0)::INT FOR id IN input_ids] AS attention_mask
FROM texts LEFT JOIN encoded USING (review_id)
