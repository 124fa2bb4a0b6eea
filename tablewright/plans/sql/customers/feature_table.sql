WITH customers AS (
    SELECT * REPLACE (if(isfinite(income), income, NULL) AS income,
                      if(isfinite(score), score, NULL) AS score)
    FROM shop_customers
), cities AS (
    SELECT city, row_number() OVER (ORDER BY min(customer_id)) - 1 AS city_label,
           avg(purchased) AS city_target_enc
    FROM customers WHERE city IS NOT NULL GROUP BY city
)
SELECT customer_id,
       CASE WHEN age <= 0 THEN NULL WHEN age <= 25 THEN 'Youth' WHEN age <= 35 THEN 'Young Adult'
            WHEN age <= 50 THEN 'Middle Age' WHEN age <= 100 THEN 'Senior' END AS age_group,
       CASE WHEN score <= 299 THEN NULL WHEN score <= 579 THEN 'Poor' WHEN score <= 669 THEN 'Fair'
            WHEN score <= 739 THEN 'Good' WHEN score <= 799 THEN 'Very Good'
            WHEN score <= 851 THEN 'Exceptional' END AS credit_tier,
       CASE WHEN income <= q[1] THEN 'Q1_Low' WHEN income <= q[2] THEN 'Q2'
            WHEN income <= q[3] THEN 'Q3' WHEN income > q[3] THEN 'Q4_High' END AS income_quartile,
       if(income > q[3], 1, 0) AS high_income_flag, city_label, city_target_enc,
       list_position(['High School', 'Bachelor', 'Master', 'PhD'], education) - 1 AS edu_ordinal,
       income / nullif(age, 0) AS income_per_age,
       1000 * score / nullif(income, 0) AS score_income_ratio,
       age::BIGINT * edu_ordinal AS age_edu_interaction
FROM customers LEFT JOIN cities USING (city),
     (SELECT quantile_cont(income, [0.25, 0.5, 0.75]) AS q FROM customers)
