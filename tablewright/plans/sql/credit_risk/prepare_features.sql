WITH clipped AS (
    SELECT application_id,
           CASE WHEN NOT isnan(age)
                THEN least(greatest(age, 18), 75) END AS age,
           CASE WHEN NOT isnan(income)
                THEN least(greatest(income, 15000), 300000) END AS income,
           CASE WHEN NOT isnan(loan_amount)
                THEN least(greatest(loan_amount, 1000), 250000) END AS loan_amount,
           CASE WHEN NOT isnan(credit_utilization)
                THEN least(greatest(credit_utilization, 0), 1) END AS credit_utilization,
           CASE WHEN NOT isnan(late_payments_12m)
                THEN least(greatest(late_payments_12m, 0), 15) END AS late_payments_12m,
           region, channel, defaulted
    FROM credit_applications
), filled AS (
    SELECT * REPLACE (
        coalesce(income, median(income) OVER ()) AS income,
        coalesce(credit_utilization, median(credit_utilization) OVER ()) AS credit_utilization)
    FROM clipped
)
SELECT *, loan_amount / (income + 0.000001) AS debt_to_income,
       credit_utilization * (1 + late_payments_12m / 5) AS payment_stress,
       if(channel = 'Online', 1, 0) AS is_online
FROM filled
