WITH people AS (
    SELECT * FROM employees QUALIFY row_no = min(row_no) OVER (PARTITION BY emp_id)
)
SELECT e.emp_id, e.name, e.mgr_id, m.name AS manager_name, m.emp_id IS NOT NULL AS manager_found
FROM people e LEFT JOIN people m ON e.mgr_id = m.emp_id
