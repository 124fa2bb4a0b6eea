WITH quotes AS (
    SELECT * FROM price_history WHERE isfinite(price)
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY product_id, quoted_at)
)
SELECT order_id, quote_id, price, price * quantity AS market_value
FROM (SELECT DISTINCT * FROM shop_orders) o
ASOF LEFT JOIN quotes q ON o.product_id = q.product_id AND (order_date + 1)::TIMESTAMP > quoted_at
