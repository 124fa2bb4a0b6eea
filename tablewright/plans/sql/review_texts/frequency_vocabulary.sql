WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(lower(text), ''), '[^\s\v\x{85}\p{Z}]+') AS tokens FROM reviews
), occurrences AS (
    SELECT review_id, unnest(range(len(tokens))) AS turn, unnest(tokens) AS token FROM texts
)
SELECT token, 1 + row_number() OVER (ORDER BY count(*) DESC, min((review_id, turn))) AS token_id,
       count(*) AS frequency
FROM occurrences GROUP BY token
UNION ALL VALUES ('<PAD>', 0, 0), ('<UNK>', 1, 0)
