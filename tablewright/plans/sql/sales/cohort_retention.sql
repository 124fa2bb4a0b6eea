WITH orders AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_order
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-01-01' AND coalesce(quantity, 1) > 0
), counted AS (
    SELECT strftime(first_order, '%Y-%m') AS cohort, month_offset::INT AS month_offset,
           count(DISTINCT customer_id) FILTER (
               date_diff('month', date_trunc('month', first_order), date_trunc('month', order_date))
               = month_offset) AS customers
    FROM orders, range(6) offsets(month_offset)
    WHERE year(first_order) = 2022 GROUP BY ALL
)
SELECT *, 100 * customers / max(customers) OVER (PARTITION BY cohort) AS retention_pct FROM counted
