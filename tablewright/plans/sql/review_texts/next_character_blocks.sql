WITH texts AS (
    SELECT review_id, regexp_extract_all(text, '(?s).') AS letters FROM reviews
), known AS (
    SELECT list(DISTINCT letter ORDER BY letter) AS alphabet
    FROM (SELECT unnest(letters) AS letter FROM texts)
), blocks AS (
    SELECT review_id, [list_position(alphabet, letter) - 1 FOR letter IN letters] AS ids,
           unnest(range(0, len(letters) - 24, 24)) AS block_start
    FROM texts, known
)
SELECT review_id, block_start, ids[block_start + 1:block_start + 24] AS input_ids,
       ids[block_start + 2:block_start + 25] AS target_ids
FROM blocks
