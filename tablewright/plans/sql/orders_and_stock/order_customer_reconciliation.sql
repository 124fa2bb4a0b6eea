SELECT order_id, coalesce(o.customer_id, c.customer_id) AS customer_id, quantity, segment,
       CASE WHEN order_id IS NULL THEN 'right_only' WHEN c.customer_id IS NULL THEN 'left_only'
            ELSE 'both' END AS presence
FROM shop_orders o FULL JOIN shop_customers c ON o.customer_id = c.customer_id
