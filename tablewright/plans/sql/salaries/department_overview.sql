SELECT dept, avg(salary) AS avg_salary, max(rating) FILTER (NOT isnan(rating)) AS best_rating,
       count(*) AS headcount
FROM employees GROUP BY dept
