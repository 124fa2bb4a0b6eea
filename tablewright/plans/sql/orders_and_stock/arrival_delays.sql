WITH sold AS (
    SELECT * FROM shop_orders WHERE quantity > 0 AND order_date <= DATE '2025-01-01'
), delays AS (
    SELECT order_date, CASE WHEN received_at::DATE > order_date
        THEN (epoch_us(received_at) - epoch_us(order_date + 1)) // 60000000 END AS minutes
    FROM sold
)
SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_rows,
       count(minutes) AS late_rows, avg(minutes / 60) AS avg_hours_late,
       max(minutes) AS max_minutes_late
FROM delays GROUP BY ALL
