WITH prices AS (
    SELECT product_id, category,
           CASE WHEN isfinite(cost_price) THEN greatest(cost_price, 0.01) END AS cost,
           CASE WHEN isfinite(sell_price) THEN sell_price END AS sell
    FROM shop_products
), profiles AS (
    SELECT customer_id, coalesce(country, (
        SELECT country FROM shop_customers WHERE country IS NOT NULL
        GROUP BY country ORDER BY count(*) DESC, country LIMIT 1
    )) AS country
    FROM shop_customers
), sales AS (
    -- Money is in cents here; a half goes to the even neighbour.
    SELECT country, category, year(order_date) || '-Q' || quarter(order_date) AS quarter, quantity,
           CASE WHEN sell < cost THEN cost ELSE sell END::DECIMAL(20, 6) * quantity * 100
               * (1 - CASE WHEN isfinite(discount) THEN discount END::DECIMAL(8, 6)) AS r,
           (floor(r) + (r - floor(r) > 0.5 OR r - floor(r) = 0.5 AND floor(r) % 2 != 0)::INT)::BIGINT
               AS cents
    FROM shop_orders LEFT JOIN prices USING (product_id) LEFT JOIN profiles USING (customer_id)
    WHERE (quantity <= 0 OR order_date > DATE '2025-01-01') IS NOT TRUE
)
SELECT country, category, quarter, grouping(country) = 1 AS all_countries,
       grouping(category) = 1 AS all_categories, grouping(quarter) = 1 AS all_quarters,
       count(*) AS order_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(cents), 0) / 100 AS revenue, avg(cents) / 100 AS avg_revenue
FROM sales GROUP BY CUBE (country, category, quarter) HAVING count(*) > 0
