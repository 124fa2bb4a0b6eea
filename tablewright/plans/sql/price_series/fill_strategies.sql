WITH numbered AS (
    SELECT *, if(isfinite(price), price, NULL) AS known, row_number() OVER (PARTITION BY product_id
               ORDER BY quoted_at, quote_id) AS i
    FROM price_history
), flanked AS (
    SELECT *, lag(known) OVER (PARTITION BY product_id ORDER BY i) AS previous,
           arg_max(known, i) OVER before AS a, max(i) FILTER (known IS NOT NULL) OVER before AS i_a,
           arg_min(known, i) OVER after AS b, min(i) FILTER (known IS NOT NULL) OVER after AS i_b
    FROM numbered
    WINDOW before AS (PARTITION BY product_id ORDER BY i),
           after AS (PARTITION BY product_id ORDER BY i DESC)
), filled AS (
    SELECT product_id, unnest(['drop', 'median', 'ffill_bfill', 'interpolate']) AS strategy,
           unnest([known, coalesce(known, middle), coalesce(a, b),
                   coalesce(known, a + (b - a) * (i - i_a) / (i_b - i_a), a)]) AS x
    FROM (SELECT *, median(known) OVER (PARTITION BY product_id) AS middle FROM flanked)
)
SELECT product_id, strategy, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std
FROM filled GROUP BY product_id, strategy
