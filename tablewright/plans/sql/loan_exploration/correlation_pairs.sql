WITH melted AS (
    SELECT application_id,
           unnest(['age', 'income', 'loan_amount', 'credit_utilization', 'late_payments_12m',
                   'credit_score', 'years_emp', 'collateral', 'defaulted']) AS feature,
           unnest([age, income, loan_amount, credit_utilization, late_payments_12m, credit_score,
                   years_emp, collateral, defaulted]) AS raw,
           unnest(range(9)) AS turn
    FROM credit_applications
), cells AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS x FROM melted
), filled AS (
    SELECT * REPLACE (coalesce(x, median(x) OVER (PARTITION BY feature)) AS x) FROM cells
), pairs AS (
    SELECT a.feature AS feature_1, b.feature AS feature_2, a.turn AS turn_1, b.turn AS turn_2,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM filled a JOIN filled b ON a.application_id = b.application_id AND a.turn < b.turn
    GROUP BY 1, 2, 3, 4
)
SELECT feature_1, feature_2, correlation,
       row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, turn_1, turn_2) AS place,
       place <= 10 AS in_top_ten
FROM pairs
