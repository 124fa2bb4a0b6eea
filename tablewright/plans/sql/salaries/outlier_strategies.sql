WITH staff AS (
    SELECT salary::DOUBLE AS salary, age::DOUBLE AS age FROM employees WHERE salary IS NOT NULL
), figures AS (
    SELECT quantile_cont(salary, [0.25, 0.75, 0.01, 0.99]) AS s, quantile_cont(age, [0.25, 0.75]) AS a,
           unnest(['original', 'winsorized', 'dropped', 'log']) AS strategy
    FROM staff
), treated AS (
    SELECT strategy, CASE
        WHEN strategy = 'original' THEN salary
        WHEN strategy = 'winsorized' THEN least(greatest(salary, s[3]), s[4])
        WHEN strategy = 'log' THEN ln(1 + if(salary < 1, 1, salary))
        WHEN salary < s[1] - 1.5 * (s[2] - s[1]) OR salary > s[2] + 1.5 * (s[2] - s[1])
            OR age < a[1] - 1.5 * (a[2] - a[1]) OR age > a[2] + 1.5 * (a[2] - a[1]) THEN NULL
        ELSE salary END AS x
    FROM figures LEFT JOIN staff ON true
)
SELECT strategy, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       max(x) AS max_value, CASE WHEN n >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skew
FROM treated GROUP BY strategy
