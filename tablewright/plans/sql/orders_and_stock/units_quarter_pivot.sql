WITH sold AS (
    SELECT * FROM shop_orders WHERE quantity > 0 AND order_date <= DATE '2025-01-01'
)
SELECT product_id, year(order_date) AS order_year,
       coalesce(sum(quantity) FILTER (quarter(order_date) = 1), 0)::BIGINT AS units_q1,
       coalesce(sum(quantity) FILTER (quarter(order_date) = 2), 0)::BIGINT AS units_q2,
       coalesce(sum(quantity) FILTER (quarter(order_date) = 3), 0)::BIGINT AS units_q3,
       coalesce(sum(quantity) FILTER (quarter(order_date) = 4), 0)::BIGINT AS units_q4,
       count(*) FILTER (quarter(order_date) = 1) AS rows_q1,
       count(*) FILTER (quarter(order_date) = 2) AS rows_q2,
       count(*) FILTER (quarter(order_date) = 3) AS rows_q3,
       count(*) FILTER (quarter(order_date) = 4) AS rows_q4
FROM sold WHERE product_id IS NOT NULL GROUP BY ALL
