SELECT dept, count(*) AS headcount, avg(salary / 1000) AS avg_salary_k,
       avg(salary / if(years_exp < 1, 1, years_exp)) AS avg_efficiency
FROM employees WHERE country = 'US' AND salary > 80000 GROUP BY dept
