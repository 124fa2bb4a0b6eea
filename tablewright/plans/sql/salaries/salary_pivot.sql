SELECT coalesce(dept, 'All') AS dept, grouping(dept) = 1 AS is_total,
       avg(salary) FILTER (job_level = 'Junior') AS junior,
       avg(salary) FILTER (job_level = 'Mid') AS mid,
       avg(salary) FILTER (job_level = 'Senior') AS senior, avg(salary) AS all_levels
FROM employees
WHERE dept IS NOT NULL AND salary IS NOT NULL AND job_level IN ('Junior', 'Mid', 'Senior')
GROUP BY ROLLUP (dept)
