WITH used AS (
    SELECT order_date, product_id, quantity, received_at::DATE - order_date > 7 AS is_late
    FROM shop_orders WHERE quantity > 0 AND order_date <= received_at::DATE
)
SELECT order_date, product_id, count(*) FILTER (NOT is_late) AS order_rows,
       coalesce(sum(quantity) FILTER (NOT is_late), 0)::BIGINT AS units,
       avg(quantity) FILTER (NOT is_late) AS avg_quantity, count(*) FILTER (is_late) AS late_rows
FROM used WHERE order_date + 8 <= (SELECT max(order_date) FROM used WHERE NOT is_late)
GROUP BY order_date, product_id
