WITH series AS (
    SELECT product_id, avg(price) AS series_mean, min(price) = max(price) AS is_flat,
           if(is_flat, 1, stddev_pop(price)) AS series_std, count(*) - 10 AS m
    FROM price_history WHERE isfinite(price) GROUP BY product_id
), scaled AS (
    SELECT *, if(is_flat, 0, (price - series_mean) / series_std) AS target
    FROM price_history JOIN series USING (product_id) WHERE isfinite(price)
)
SELECT quote_id, product_id,
       list(target) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS history, target,
       if(row_number() OVER w - 10 <= m * 4 // 5, 'train', 'test') AS split, series_mean, series_std
FROM scaled WINDOW w AS (PARTITION BY product_id ORDER BY quoted_at, quote_id)
QUALIFY row_number() OVER w > 10
