WITH customers AS (
    SELECT customer_id, city, purchased, if(isfinite(income), income, NULL) AS income,
           ('0x' || md5('42:' || customer_id)[:8])::BIGINT % 5 AS fold
    FROM shop_customers
), scale AS (
    SELECT min(income) AS low, max(income) AS high, avg(income) AS mean, stddev_samp(income) AS std
    FROM customers WHERE fold != 0
)
SELECT customer_id, fold,
       (SELECT avg(purchased) FROM customers o WHERE o.city = c.city AND o.fold != c.fold)
           AS city_target_enc,
       (income - low) / nullif(high - low, 0) AS income_minmax,
       (income - mean) / nullif(std, 0) AS income_zscore
FROM customers c, scale
