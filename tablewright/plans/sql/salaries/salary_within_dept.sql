SELECT row_no, dept, avg(salary) OVER d AS dept_mean, salary - dept_mean AS vs_mean,
       vs_mean / nullif(stddev_samp(salary) OVER d, 0) AS salary_z,
       rank() OVER (d ORDER BY salary DESC) + (count(*) OVER (PARTITION BY dept, salary) - 1) / 2
           AS salary_rank,
       avg(salary) OVER (PARTITION BY dept, job_level) AS level_mean,
       CASE WHEN salary < quantile_cont(salary::DOUBLE, 0.25) OVER d THEN 'Low'
            WHEN salary > quantile_cont(salary::DOUBLE, 0.75) OVER d THEN 'High' ELSE 'Mid' END AS band,
       dept_mean > 75000 AS high_pay_dept
FROM employees WHERE dept IS NOT NULL AND salary IS NOT NULL WINDOW d AS (PARTITION BY dept)
