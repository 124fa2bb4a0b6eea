SELECT row_no, emp_id, country, job_level, age, salary FROM employees
WHERE dept = 'Eng' AND salary > 100000
