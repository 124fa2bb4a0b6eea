WITH planes AS (
    SELECT pair_id, channel::INT AS channel, pixels[16 * channel + 1:16 * channel + 16]::INT[] AS p
    FROM image_pairs, range(3) AS channels(channel)
    WHERE len(pixels) = 48 AND list_count(pixels) = 48
)
SELECT pair_id, channel, list_avg(p) / 127.5 - 1 AS mean,
       [list_avg(p[4 * r + 1:4 * r + 4]) / 127.5 - 1 FOR r IN range(4)] AS row_means,
       [(p[c] + p[c + 4] + p[c + 8] + p[c + 12]) / 510 - 1 FOR c IN range(1, 5)] AS column_means,
       [p[1], p[3], p[9], p[11]] AS preview
FROM planes
