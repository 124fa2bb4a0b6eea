WITH figures AS (
    SELECT avg(salary) AS mean, stddev_samp(salary) AS std, mad(salary::DOUBLE) AS mad,
           quantile_cont(salary::DOUBLE, [0.01, 0.25, 0.5, 0.75, 0.99]) AS q
    FROM employees
)
SELECT row_no, salary, coalesce(std > 0 AND abs(salary - mean) > 3 * std, false) AS z_outlier,
       salary < q[2] - 1.5 * (q[4] - q[2]) OR salary > q[4] + 1.5 * (q[4] - q[2]) AS iqr_outlier,
       0.6745 * abs(salary - q[3]) / (mad + 1e-9) > 3.5 AS mad_outlier,
       least(greatest(salary, q[1]), q[5]) AS winsorized
FROM employees, figures WHERE salary IS NOT NULL
