WITH people AS (
    SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM employees
    QUALIFY row_no = min(row_no) OVER (PARTITION BY emp_id)
), staff AS (
    SELECT * FROM people WHERE dept IS NOT NULL AND salary BETWEEN 20000 AND 500000
), departments AS (
    SELECT dept, list(years_exp ORDER BY years_exp) FILTER (years_exp IS NOT NULL) AS years,
           list(salary) FILTER (salary >= 100000 AND years_exp < 3 AND coalesce(rating, 0) < 2.5)
               AS at_risk
    FROM staff GROUP BY dept
)
SELECT dept, coalesce(len(at_risk), 0) AS at_risk_count, list_avg(at_risk) AS at_risk_avg_salary,
       years[1 + round((len(years) - 1) * 0.25)::INT] AS q1_exp,
       years[1 + round((len(years) - 1) * 0.5)::INT] AS median_exp,
       years[1 + round((len(years) - 1) * 0.75)::INT] AS q3_exp
FROM departments
