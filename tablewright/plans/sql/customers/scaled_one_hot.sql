WITH customers AS (
    SELECT customer_id, city, age::DOUBLE AS age, if(isfinite(income), income, NULL) AS income,
           if(isfinite(score), score, NULL) AS score
    FROM shop_customers
), known AS (
    SELECT coalesce(list(DISTINCT city ORDER BY city), []) AS cities FROM customers
    WHERE city IS NOT NULL
)
SELECT customer_id,
       (age - min(age) OVER ()) / nullif(max(age) OVER () - min(age) OVER (), 0)
           AS age_minmax,
       (income - min(income) OVER ()) / nullif(max(income) OVER () - min(income) OVER (), 0)
           AS income_minmax,
       (score - min(score) OVER ()) / nullif(max(score) OVER () - min(score) OVER (), 0)
           AS score_minmax,
       (age - avg(age) OVER ()) / nullif(stddev_samp(age) OVER (), 0) AS age_zscore,
       (income - avg(income) OVER ()) / nullif(stddev_samp(income) OVER (), 0) AS income_zscore,
       (score - avg(score) OVER ()) / nullif(stddev_samp(score) OVER (), 0) AS score_zscore,
       list_transform(cities, lambda other: if(other = city, 1, 0)) AS city_one_hot
FROM customers, known
