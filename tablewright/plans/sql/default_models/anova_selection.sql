WITH melted AS (
    SELECT defaulted,
           unnest(['age', 'income', 'loan_amount', 'credit_utilization', 'late_payments_12m',
                   'credit_score', 'years_emp', 'collateral']) AS feature,
           unnest([age, income, loan_amount, credit_utilization, late_payments_12m, credit_score,
                   years_emp, collateral]) AS raw,
           unnest(range(8)) AS turn
    FROM credit_applications WHERE defaulted IN (0, 1)
), cells AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS x FROM melted
), filled AS (
    SELECT * REPLACE (coalesce(x, median(x) OVER (PARTITION BY feature)) AS x) FROM cells
), indicators AS (
    SELECT unnest(['region_North', 'region_South', 'region_East', 'region_West', 'channel_Branch',
                   'channel_Online', 'channel_Partner', 'grade_A', 'grade_B', 'grade_C', 'grade_D',
                   'grade_E']) AS feature,
           unnest(range(8, 20)) AS turn
), features AS (
    SELECT feature, turn, defaulted, x FROM filled
    UNION ALL
    SELECT feature, turn, defaulted,
           if(feature IN ('region_' || region, 'channel_' || channel, 'grade_' || grade), 1, 0)
    FROM credit_applications, indicators WHERE defaulted IN (0, 1)
), centred AS (
    SELECT *, avg(x) OVER (PARTITION BY feature, defaulted) AS class_mean,
           avg(x) OVER (PARTITION BY feature) AS grand_mean
    FROM features
), scores AS (
    SELECT feature, turn, CASE WHEN count(DISTINCT defaulted) = 2 AND min(x) < max(x) THEN
        sum((class_mean - grand_mean) ^ 2) * (count(*) - 2) / nullif(sum((x - class_mean) ^ 2), 0)
        END AS f_score
    FROM centred GROUP BY feature, turn
)
SELECT feature, f_score, row_number() OVER (ORDER BY f_score DESC NULLS LAST, turn) AS place,
       place <= 10 AS selected
FROM scores
