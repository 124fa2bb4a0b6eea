SELECT emp_id, row_no, name, dept, salary, rating, count(*) OVER person AS times_seen
FROM employees WINDOW person AS (PARTITION BY emp_id) QUALIFY row_no = min(row_no) OVER person
