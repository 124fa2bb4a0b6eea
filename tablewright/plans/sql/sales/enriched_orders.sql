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
), ranked AS (
    -- A revenue is at most a quantile if its first position is at most the quantile's position.
    SELECT *, rank() OVER (ORDER BY revenue NULLS LAST) - 1 AS below, count(revenue) OVER () AS n
    FROM priced
)
SELECT order_id, o.customer_id, product_id, order_date,
       CASE WHEN c.customer_id IS NOT NULL THEN coalesce(country, (
           SELECT country FROM shop_customers WHERE country IS NOT NULL
           GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)) END AS country,
       segment, category, revenue / 100 AS revenue, cogs / 100 AS cogs, profit / 100 AS profit,
       CASE WHEN revenue IS NULL THEN NULL WHEN 3 * below <= n - 1 THEN 'Small'
            WHEN 3 * below <= 2 * (n - 1) THEN 'Medium' ELSE 'Large' END AS value_tier
FROM ranked o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
