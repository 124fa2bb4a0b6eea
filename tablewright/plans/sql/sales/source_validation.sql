WITH profiles AS (
    SELECT 'shop_orders' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows, unnest([
           ('order_id', 'bigint', count(*) FILTER (order_id IS NULL)),
           ('customer_id', 'bigint', count(*) FILTER (customer_id IS NULL)),
           ('product_id', 'bigint', count(*) FILTER (product_id IS NULL)),
           ('order_date', 'date', count(*) FILTER (order_date IS NULL)),
           ('quantity', 'int', count(*) FILTER (quantity IS NULL)),
           ('discount', 'double', count(*) FILTER (discount IS NULL OR isnan(discount))),
           ('ship_days', 'int', count(*) FILTER (ship_days IS NULL)),
           ('received_at', 'timestamp_ntz', count(*) FILTER (received_at IS NULL))]) AS c
    FROM shop_orders
    UNION ALL
    SELECT 'shop_customers' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows, unnest([
           ('customer_id', 'bigint', count(*) FILTER (customer_id IS NULL)),
           ('name', 'string', count(*) FILTER (name IS NULL)),
           ('email', 'string', count(*) FILTER (email IS NULL)),
           ('country', 'string', count(*) FILTER (country IS NULL)),
           ('segment', 'string', count(*) FILTER (segment IS NULL)),
           ('join_date', 'date', count(*) FILTER (join_date IS NULL)),
           ('age', 'int', count(*) FILTER (age IS NULL)),
           ('income', 'double', count(*) FILTER (income IS NULL OR isnan(income))),
           ('score', 'double', count(*) FILTER (score IS NULL OR isnan(score))),
           ('education', 'string', count(*) FILTER (education IS NULL)),
           ('city', 'string', count(*) FILTER (city IS NULL)),
           ('vip', 'string', count(*) FILTER (vip IS NULL)),
           ('note', 'string', count(*) FILTER (note IS NULL)),
           ('purchased', 'int', count(*) FILTER (purchased IS NULL))]) AS c
    FROM shop_customers
    UNION ALL
    SELECT 'shop_products' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS distinct_rows, unnest([
           ('product_id', 'bigint', count(*) FILTER (product_id IS NULL)),
           ('product_name', 'string', count(*) FILTER (product_name IS NULL)),
           ('sku', 'string', count(*) FILTER (sku IS NULL)),
           ('category', 'string', count(*) FILTER (category IS NULL)),
           ('sub_category', 'string', count(*) FILTER (sub_category IS NULL)),
           ('cost_price', 'double', count(*) FILTER (cost_price IS NULL OR isnan(cost_price))),
           ('sell_price', 'double', count(*) FILTER (sell_price IS NULL OR isnan(sell_price))),
           ('stock', 'array<struct<warehouse:string,stock_qty:int>>',
            count(*) FILTER (stock IS NULL)),
           ('reorder_points', 'array<struct<warehouse:string,reorder_pt:int>>',
            count(*) FILTER (reorder_points IS NULL))]) AS c
    FROM shop_products
)
SELECT table_name, c[1] AS column_name, c[2] AS data_type, row_count,
       row_count - distinct_rows AS duplicate_rows, c[3] AS missing
FROM profiles
