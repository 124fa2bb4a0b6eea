WITH sold AS (
    SELECT * FROM shop_orders WHERE quantity > 0 AND order_date <= DATE '2025-01-01'
)
SELECT date_trunc('week', order_date + ship_days)::DATE AS ship_week, count(*) AS order_rows,
       avg(ship_days) AS avg_days, avg((ship_days <= 3)::INT) AS on_time_rate,
       count(*) FILTER (order_date + ship_days > order_date + 5) AS overdue,
       max(order_date + 5) AS last_due
FROM sold WHERE ship_days >= 0 GROUP BY ALL
