WITH sold AS (
    SELECT * FROM shop_orders WHERE quantity > 0 AND order_date <= DATE '2025-01-01'
), shares AS (
    SELECT product_id, warehouse, stock_qty / sum(stock_qty) OVER (PARTITION BY product_id) AS share
    FROM (SELECT product_id, unnest(stock, recursive := true) FROM shop_products)
    WHERE warehouse IS NOT NULL AND stock_qty > 0
)
SELECT date_trunc('month', order_date)::DATE AS month_start, warehouse, sum(quantity * share) AS units
FROM sold JOIN shares USING (product_id) GROUP BY ALL
