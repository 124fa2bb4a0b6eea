WITH cells AS (
    SELECT row_no, 'age' AS name, age::DOUBLE AS x FROM employees
    UNION ALL SELECT row_no, 'salary', salary FROM employees
), limits AS (
    SELECT name, avg(x) AS mean, nullif(stddev_samp(x), 0) AS std, median(x) AS middle, mad(x) AS mad,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           if(name = 'age', quantile_cont(x, [0.005, 0.995]), quantile_cont(x, [0.01, 0.99])) AS caps
    FROM cells GROUP BY name
), screened AS (
    SELECT row_no, name, if(x IS NULL, NULL, least(greatest(x, caps[1]), caps[2])) AS capped,
           if(abs(x - mean) / std > 3, ['z'], [])
               || if(x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), ['iqr'], [])
               || if(0.6745 * abs(x - middle) / (mad + 1e-9) > 3.5, ['mad'], []) AS rules
    FROM cells JOIN limits USING (name)
)
SELECT row_no, a.rules AS age_rules, s.rules AS salary_rules, a.capped AS age_capped,
       s.capped AS salary_capped, NOT list_contains(a.rules || s.rules, 'iqr') AS kept
FROM screened a JOIN screened s USING (row_no) WHERE a.name = 'age' AND s.name = 'salary'
