WITH staff AS (
    SELECT job_level, salary::BIGINT AS salary FROM employees
    WHERE job_level IS NOT NULL AND salary IS NOT NULL
), ends AS (
    -- Doubled, so that the half added to a zero range is still a whole number.
    SELECT 2 * min(salary) - (min(salary) = max(salary))::INT AS lo,
           2 * max(salary) + (min(salary) = max(salary))::INT AS hi
    FROM staff
)
SELECT job_level, bin, (lo + bin * (hi - lo) / 30) / 2 AS bin_start,
       (lo + (bin + 1) * (hi - lo) / 30) / 2 AS bin_end,
       count(*) FILTER (least(30 * (2 * salary - lo) // (hi - lo), 29) = bin) AS n
FROM staff, ends, range(30) bins(bin) GROUP BY ALL
