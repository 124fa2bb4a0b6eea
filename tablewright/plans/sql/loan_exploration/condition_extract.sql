WITH loans AS (
    SELECT application_id, channel,
           nullif(credit_utilization, 'NaN'::DOUBLE) AS credit_utilization,
           nullif(late_payments_12m, 'NaN'::DOUBLE) AS late_payments_12m,
           nullif(loan_amount, 'NaN'::DOUBLE) AS loan_amount, nullif(income, 'NaN'::DOUBLE) AS income
    FROM credit_applications
)
SELECT * FROM loans
WHERE channel = 'Online' AND credit_utilization > 0.6
  AND (late_payments_12m >= 3 OR loan_amount > 0.5 * income)
