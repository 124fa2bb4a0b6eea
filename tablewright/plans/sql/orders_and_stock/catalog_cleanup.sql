SELECT product_id,
       regexp_replace(product_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS clean_name,
       upper(replace(clean_name, 'ß', 'SS')) AS upper_name,
       array_to_string(list_transform(string_split(lower(clean_name), ''), lambda letter, i:
           if(i > 1 AND regexp_matches(lower(clean_name)[i - 1], '\pL'), letter, upper(letter))), '')
           AS title_name,
       string_split(clean_name, ' ')[1] AS first_word, length(product_name) AS name_len,
       nullif(regexp_extract(sku, 'SKU-([0-9]+)-', 1), '') AS sku_number,
       starts_with(sku, 'SKU-') AS has_sku_prefix, len(stock) AS warehouses,
       if(stock IS NULL, NULL, coalesce(list_sum(quantities), 0))::BIGINT AS stock_sum,
       list_avg(quantities) AS stock_mean, list_max(quantities) AS stock_max
FROM (SELECT *, list_transform(stock, lambda entry: entry.stock_qty) AS quantities FROM shop_products)
