WITH sold AS (
    SELECT * FROM shop_orders WHERE quantity > 0 AND order_date <= DATE '2025-01-01'
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM sold
), sales AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start, sum(quantity) AS units
    FROM sold JOIN shop_products USING (product_id) GROUP BY ALL
), grid AS (
    SELECT category, month_start, coalesce(units, 0)::BIGINT AS units
    FROM (SELECT DISTINCT category, month_start FROM shop_products, months WHERE category IS NOT NULL)
    LEFT JOIN sales USING (category, month_start)
)
SELECT *, avg(units) OVER (w ROWS 2 PRECEDING) AS mean_3m,
       100 * (units / nullif(lag(units) OVER w, 0) - 1) AS growth_pct
FROM grid WINDOW w AS (PARTITION BY category ORDER BY month_start)
