SELECT dept, country, avg(salary) AS avg_salary, count(*) AS headcount FROM employees
WHERE age < 40 GROUP BY dept, country ORDER BY avg_salary DESC
