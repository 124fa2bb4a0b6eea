WITH windows AS (
    SELECT quote_id, product_id, price, lag(price) OVER w AS lag1, lag(price, 7) OVER w AS lag7,
           price / nullif(lag1, 0) - 1 AS change1,
           if(row_number() OVER w >= 7, avg(price) OVER (w ROWS 6 PRECEDING), NULL) AS ma7,
           if(row_number() OVER w >= 30, avg(price) OVER (w ROWS 29 PRECEDING), NULL) AS ma30,
           if(row_number() OVER w >= 30, stddev_samp(price) OVER (w ROWS 29 PRECEDING), NULL) AS std30,
           avg(price) OVER w AS running_mean
    FROM price_history WHERE isfinite(price)
    WINDOW w AS (PARTITION BY product_id ORDER BY quoted_at, quote_id)
)
SELECT * EXCLUDE (price), ma30 + 2 * std30 AS upper_band, ma30 - 2 * std30 AS lower_band,
       CASE WHEN price > upper_band + 1e-6 THEN 'above' WHEN price < lower_band - 1e-6 THEN 'below'
            WHEN ma30 IS NOT NULL THEN 'inside' END AS breach
FROM windows
