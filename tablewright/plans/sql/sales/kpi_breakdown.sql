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
), members AS (
    SELECT 'segment' AS dimension, segment AS member, priced.*
    FROM priced JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'category', category, * FROM priced
    UNION ALL SELECT 'month', strftime(order_date, '%Y-%m'), * FROM priced
    WHERE order_date >= DATE '2024-07-01'
)
SELECT dimension, member, coalesce(sum(revenue), 0) / 100 AS revenue,
       coalesce(sum(profit), 0) / 100 AS profit, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count,
       100 * coalesce(sum(profit), 0) / nullif(sum(revenue), 0) AS margin_pct
FROM members WHERE member IS NOT NULL GROUP BY dimension, member
