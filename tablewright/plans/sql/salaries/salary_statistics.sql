SELECT dept, country, count(*) AS headcount, avg(salary) AS avg_salary,
       median(salary) AS median_salary, stddev_samp(salary) AS std_salary, min(salary) AS min_salary,
       max(salary) AS max_salary, coalesce(sum(bonus), 0)::BIGINT AS total_bonus,
       first(emp_id ORDER BY salary DESC, row_no) FILTER (salary IS NOT NULL) AS top_emp_id,
       count(*) FILTER (is_high) AS high_count, high_count / headcount AS high_rate,
       avg(salary) FILTER (is_high) AS high_avg_salary,
       median(salary) FILTER (is_high) AS high_median_salary
FROM (SELECT *, rating >= 4 AND NOT isnan(rating) AS is_high FROM employees) GROUP BY dept, country
