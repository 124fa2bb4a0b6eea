WITH loans AS (
    SELECT * REPLACE (if(isfinite(income), income, NULL) AS income,
                      if(isfinite(credit_score), credit_score, NULL) AS credit_score,
                      if(isfinite(years_emp), years_emp, NULL) AS years_emp)
    FROM credit_applications
)
SELECT application_id, coalesce(l.age, -1) AS age, coalesce(l.loan_purpose, 'Unknown') AS loan_purpose,
       coalesce(l.credit_score, median(l.credit_score) OVER ()) AS credit_score,
       coalesce(l.years_emp, median(l.years_emp) OVER ()) AS years_emp,
       coalesce(l.home_ownership, (
           SELECT home_ownership FROM loans WHERE home_ownership IS NOT NULL
           GROUP BY ALL ORDER BY count(*) DESC, home_ownership LIMIT 1)) AS home_ownership,
       coalesce(l.income, median(l.income) OVER (PARTITION BY coalesce(l.loan_purpose, 'Unknown')),
                median(l.income) OVER ()) AS income,
       6 - list_count([l.age, l.credit_score, l.years_emp, l.income])
         - list_count([l.loan_purpose, l.home_ownership]) AS filled_cells
FROM loans l
