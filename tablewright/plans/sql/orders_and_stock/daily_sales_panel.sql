WITH sold AS (
    SELECT * FROM shop_orders WHERE quantity > 0 AND order_date <= DATE '2025-01-01'
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM sold
), days AS (
    SELECT sales_date, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM calendar LEFT JOIN sold ON order_date = sales_date GROUP BY sales_date
)
SELECT sales_date, units,
       CASE WHEN row_number() OVER w >= 7 THEN avg(units) OVER (w ROWS 6 PRECEDING) END AS ma7,
       CASE WHEN row_number() OVER w >= 30 THEN avg(units) OVER (w ROWS 29 PRECEDING) END AS ma30,
       (sum(units) OVER (PARTITION BY year(sales_date) ORDER BY sales_date))::BIGINT AS ytd_total,
       100 * (units / nullif(lag(units, 7) OVER w, 0) - 1) AS pct_change_7d
FROM days WINDOW w AS (ORDER BY sales_date)
