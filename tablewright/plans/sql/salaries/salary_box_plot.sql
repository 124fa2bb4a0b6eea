WITH levels AS (
    SELECT job_level, count(*) AS n, quantile_cont(salary::DOUBLE, 0.25) AS q1,
           median(salary::DOUBLE) AS median, quantile_cont(salary::DOUBLE, 0.75) AS q3,
           list(salary) AS salaries
    FROM employees WHERE job_level IS NOT NULL AND salary IS NOT NULL GROUP BY job_level
), whiskers AS (
    SELECT *,
           least(q1, list_min([s FOR s IN salaries IF s >= q1 - 1.5 * (q3 - q1)])) AS whisker_low,
           greatest(q3, list_max([s FOR s IN salaries IF s <= q3 + 1.5 * (q3 - q1)])) AS whisker_high
    FROM levels
)
SELECT * EXCLUDE (salaries), len([s FOR s IN salaries IF s < whisker_low]) AS outliers_low,
       len([s FOR s IN salaries IF s > whisker_high]) AS outliers_high
FROM whiskers
