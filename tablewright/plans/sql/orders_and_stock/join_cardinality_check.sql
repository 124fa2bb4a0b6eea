WITH lefts AS (
    SELECT join_name, k, count(*) AS l FROM (
        SELECT 'orders_customers' AS join_name, customer_id AS k FROM shop_orders
        UNION ALL SELECT 'products_prices', product_id FROM shop_products
        UNION ALL SELECT 'orders_prices', product_id FROM shop_orders
        UNION ALL SELECT 'staff_managers', mgr_id FROM employees) GROUP BY ALL
), rights AS (
    SELECT join_name, k, count(*) AS r FROM (
        SELECT 'orders_customers' AS join_name, customer_id AS k FROM shop_customers
        UNION ALL SELECT 'products_prices', product_id FROM price_history
        UNION ALL SELECT 'orders_prices', product_id FROM price_history
        UNION ALL SELECT 'staff_managers', emp_id FROM employees) GROUP BY ALL
), joins AS (
    SELECT unnest(['orders_customers', 'products_prices', 'orders_prices', 'staff_managers'])
        AS join_name
)
SELECT join_name, coalesce(sum(l), 0)::BIGINT AS left_rows, coalesce(sum(r), 0)::BIGINT AS right_rows,
       count(l * r) AS shared_keys, coalesce(sum(l * r), 0)::BIGINT AS inner_rows,
       coalesce(sum(coalesce(l * r, l, r)), 0)::BIGINT AS full_rows,
       coalesce(max(l * r), 0) AS max_key_rows,
       if(max(l) FILTER (k IS NOT NULL) > 1, 'm', '1') || ':'
           || if(max(r) FILTER (k IS NOT NULL) > 1, 'm', '1') AS relation
FROM joins LEFT JOIN (FROM lefts FULL JOIN rights USING (join_name, k)) USING (join_name)
GROUP BY join_name
