WITH melted AS (
    SELECT defaulted,
           unnest(['age', 'income', 'loan_amount', 'credit_utilization', 'late_payments_12m',
                   'credit_score', 'years_emp', 'collateral']) AS feature,
           unnest([age, income, loan_amount, credit_utilization, late_payments_12m, credit_score,
                   years_emp, collateral]) AS raw,
           unnest(range(8)) AS turn
    FROM credit_applications
), cells AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS x FROM melted
), filled AS (
    SELECT * REPLACE (coalesce(x, median(x) OVER (PARTITION BY feature)) AS x) FROM cells
)
SELECT feature, count(*) FILTER (defaulted = 0) AS n_repaid,
       count(*) FILTER (defaulted = 1) AS n_defaulted, avg(x) FILTER (defaulted = 0) AS mean_repaid,
       avg(x) FILTER (defaulted = 1) AS mean_defaulted,
       100 * (mean_defaulted - mean_repaid) / nullif(mean_repaid, 0) AS diff_pct
FROM filled GROUP BY feature
