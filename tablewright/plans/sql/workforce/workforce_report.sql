WITH people AS (
    SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM employees
    QUALIFY row_no = min(row_no) OVER (PARTITION BY emp_id)
), staff AS (
    SELECT * FROM people WHERE dept IS NOT NULL AND salary BETWEEN 20000 AND 500000
)
SELECT dept, count(*) AS headcount, avg(salary) AS avg_salary, median(salary) AS median_salary,
       max(salary) AS max_salary, avg(years_exp) AS avg_exp,
       count(*) FILTER (rating >= 4) AS top_performers, 100 * top_performers / headcount AS top_pct,
       count(*) FILTER (salary < 60000) AS band_low,
       count(*) FILTER (salary >= 60000 AND salary < 100000) AS band_mid,
       count(*) FILTER (salary >= 100000 AND salary < 150000) AS band_high,
       count(*) FILTER (salary >= 150000) AS band_executive
FROM staff GROUP BY dept
