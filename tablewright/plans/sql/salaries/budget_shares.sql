WITH plans(dept, target, budget) AS (
    VALUES ('Eng', 100000, 5000000), ('HR', 70000, 2000000), ('Sales', 75000, 3000000),
           ('Finance', 90000, 2500000), ('Legal', 85000, 1500000)
)
SELECT row_no, emp_id, dept, salary, budget, salary / budget * 100 AS budget_pct
FROM employees LEFT JOIN plans USING (dept)
