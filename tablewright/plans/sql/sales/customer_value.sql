WITH costs AS (
    SELECT product_id, category,
           CASE WHEN isfinite(cost_price) THEN greatest(cost_price, 0.01) END AS cost,
           CASE WHEN isfinite(sell_price) THEN sell_price END AS sell
    FROM shop_products
), unrounded AS (
    SELECT o.*, category,
           CASE WHEN sell < cost THEN cost ELSE sell END::DECIMAL(20, 6) * quantity * 100
               * (1 - CASE WHEN isfinite(discount) THEN discount END::DECIMAL(8, 6)) AS r,
           cost::DECIMAL(20, 6) * quantity * 100 AS c
    FROM shop_orders o LEFT JOIN costs USING (product_id)
    WHERE (quantity <= 0 OR order_date > DATE '2025-01-01') IS NOT TRUE
), priced AS (
    -- Money is in cents here; a half goes to the even neighbour.
    SELECT * EXCLUDE (r, c),
           (floor(r) + (r - floor(r) > 0.5 OR r - floor(r) = 0.5 AND floor(r) % 2 != 0)::INT)::BIGINT
               AS revenue,
           (floor(c) + (c - floor(c) > 0.5 OR c - floor(c) = 0.5 AND floor(c) % 2 != 0)::INT)::BIGINT
               AS cogs,
           revenue - cogs AS profit
    FROM unrounded
), customers AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders,
           coalesce(sum(revenue), 0) / 100 AS total_revenue,
           coalesce(sum(profit), 0) / 100 AS total_profit, avg(revenue) / 100 AS avg_order_value,
           DATE '2025-01-01' - max(order_date) AS recency_days,
           max(order_date) - min(order_date) AS tenure_days
    FROM priced WHERE customer_id IS NOT NULL GROUP BY customer_id
), ranked AS (
    SELECT *, percent_rank() OVER (ORDER BY total_revenue) AS share_below FROM customers
)
SELECT * EXCLUDE (share_below),
       CASE WHEN share_below <= 0.25 THEN 'Low' WHEN share_below <= 0.5 THEN 'Mid'
            WHEN share_below <= 0.75 THEN 'High' ELSE 'VIP' END AS clv_tier
FROM ranked
