SELECT *, 'head' AS side,
       row_number() OVER (PARTITION BY product_id ORDER BY quoted_at, quote_id)::INT AS place
FROM price_history QUALIFY place <= 3
UNION ALL
SELECT *, 'tail' AS side,
       row_number() OVER (PARTITION BY product_id ORDER BY quoted_at DESC, quote_id DESC)::INT
           AS place
FROM price_history QUALIFY place <= 3
