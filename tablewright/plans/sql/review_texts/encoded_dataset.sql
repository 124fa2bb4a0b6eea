WITH texts AS (
    SELECT *, regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9]+') AS tokens,
           row_number() OVER (ORDER BY review_id) AS i, count(*) OVER () AS n,
           CASE WHEN i <= n * 8 // 10 THEN 'train' WHEN i <= n * 8 // 10 + n // 10 THEN 'val'
                ELSE 'test' END AS split
    FROM reviews
), occurrences AS (
    SELECT review_id, split, unnest(range(len(tokens))) AS turn, unnest(tokens) AS token FROM texts
), vocabulary AS (
    SELECT token, 1 + row_number() OVER (ORDER BY min((review_id, turn))) AS token_id
    FROM occurrences WHERE split = 'train' GROUP BY token
), encoded AS (
    SELECT review_id, list(coalesce(token_id, 1) ORDER BY turn) AS ids
    FROM occurrences LEFT JOIN vocabulary USING (token) GROUP BY review_id
)
SELECT review_id, split, label, list_resize(coalesce(ids, []), 32, 0) AS token_ids,
       len(tokens) AS n_tokens
FROM texts LEFT JOIN encoded USING (review_id)
