WITH people AS (
    SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM employees
    QUALIFY row_no = min(row_no) OVER (PARTITION BY emp_id)
), staff AS (
    SELECT * FROM people WHERE dept IS NOT NULL AND salary BETWEEN 20000 AND 500000
)
SELECT row_number() OVER (ORDER BY salary DESC, emp_id) AS place, emp_id, dept, salary, years_exp,
       CASE WHEN rating >= 4 THEN 'Top' WHEN rating >= 2.5 THEN 'Solid' ELSE 'Develop' END AS perf_tier
FROM staff QUALIFY place <= 10
