SELECT s.product_id, s.entry.warehouse, s.entry.stock_qty, p.entry.reorder_pt,
       coalesce(s.entry.stock_qty < coalesce(p.entry.reorder_pt, 0), false) AS needs_reorder
FROM (SELECT product_id, unnest(stock) AS entry FROM shop_products) s
LEFT JOIN (SELECT product_id, unnest(reorder_points) AS entry FROM shop_products) p
    ON s.product_id = p.product_id AND s.entry.warehouse = p.entry.warehouse
WHERE s.entry IS NOT NULL
