WITH plans(dept, target, budget) AS (
    VALUES ('Eng', 100000, 5000000), ('HR', 70000, 2000000), ('Sales', 75000, 3000000),
           ('Finance', 90000, 2500000), ('Legal', 85000, 1500000)
)
SELECT dept, target, budget, count(*) AS headcount, count(*) FILTER (salary > target) AS above_target,
       avg(salary / target - 1) AS avg_vs_target, avg(100 * salary::DOUBLE / budget) AS avg_budget_pct
FROM employees LEFT JOIN plans USING (dept) GROUP BY ALL
