WITH melted AS (
    SELECT unnest(['age', 'income', 'loan_amount', 'credit_utilization', 'late_payments_12m',
                   'credit_score', 'years_emp', 'collateral', 'defaulted']) AS feature,
           unnest([age, income, loan_amount, credit_utilization, late_payments_12m, credit_score,
                   years_emp, collateral, defaulted]) AS raw,
           unnest(range(9)) AS turn
    FROM credit_applications
), cells AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS x FROM melted
), described AS (
    SELECT feature AS column_name, count(x) AS n, count(*) - n AS missing, avg(x) AS mean,
           stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
           CASE WHEN n >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skew,
           CASE WHEN n >= 4 THEN if(min(x) = max(x), 0, kurtosis(x)) END AS kurtosis,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells GROUP BY feature
)
SELECT *, (SELECT count(*) FROM cells WHERE feature = column_name
           AND (x < lower_fence - 1e-9 OR x > upper_fence + 1e-9)) AS outliers
FROM described
