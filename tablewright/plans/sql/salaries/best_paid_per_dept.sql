SELECT dept, row_number() OVER (PARTITION BY dept ORDER BY salary DESC, row_no) AS place, emp_id,
       job_level, salary
FROM employees WHERE dept IS NOT NULL AND salary IS NOT NULL QUALIFY place <= 2
