WITH sold AS (
    SELECT * FROM shop_orders
    WHERE quantity > 0 AND order_date <= DATE '2025-01-01' AND product_id IS NOT NULL
)
SELECT product_id, make_date(year(order_date), 3 * q - 2, 1) AS quarter_start,
       sum(if(quarter(order_date) = q, quantity, 0))::BIGINT AS units,
       count(*) FILTER (quarter(order_date) = q) AS order_rows,
       units / sum(quantity) AS year_share
FROM sold, range(1, 5) AS quarters(q)
GROUP BY 1, 2
