WITH openings AS (
    SELECT product_id, date_trunc('month', quoted_at) AS month,
           first(price ORDER BY quoted_at, quote_id) AS price
    FROM price_history WHERE isfinite(price) GROUP BY ALL
), days AS (
    SELECT product_id, unnest(generate_series(min(month), max(month), INTERVAL 1 DAY)) AS day
    FROM openings GROUP BY product_id
)
SELECT d.product_id, day::DATE AS price_date, price
FROM days d LEFT JOIN openings o ON d.product_id = o.product_id AND date_trunc('month', day) = month
