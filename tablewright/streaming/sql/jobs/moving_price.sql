SELECT product_id, quoted_at::DATE - days::INT AS window_start, count(*) AS n,
       avg(price) AS mean_price, stddev_samp(price) AS std_price
FROM price_history, range(7) offsets(days) WHERE isfinite(price) GROUP BY ALL
