SELECT date_trunc('month', order_date)::DATE AS month_start, coalesce(category, 'Unknown') AS category,
       count(*) AS order_count, sum(quantity)::BIGINT AS units, avg(quantity) AS avg_quantity
FROM (SELECT DISTINCT * FROM shop_orders) LEFT JOIN shop_products USING (product_id)
WHERE quantity > 0 AND order_date <= DATE '2025-01-01' GROUP BY 1, 2
