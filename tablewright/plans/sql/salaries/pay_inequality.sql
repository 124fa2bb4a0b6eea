WITH ranked AS (
    SELECT dept, salary::HUGEINT AS salary, count(*) OVER (PARTITION BY dept) AS n,
           row_number() OVER (PARTITION BY dept ORDER BY salary) AS place
    FROM employees WHERE salary > 0
)
SELECT dept, n, sum((2 * place - n - 1) * salary) / (n * sum(salary)) AS gini,
       avg(salary) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean
FROM ranked GROUP BY dept, n
