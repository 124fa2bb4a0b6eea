WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM raw_lines
    WHERE feed = 'users_csv' AND line NOT IN ('', 'user_id,signup_date,age,city,income,is_paid')
), cells AS (
    SELECT file_name, dense_rank() OVER (PARTITION BY file_name ORDER BY line_id) <= 200 AS in_head,
           ['user_id', 'signup_date', 'age', 'city', 'income', 'is_paid'][i] AS column_name,
           nullif(nullif(trim(fields[i], ' '), ''), 'N/A') AS v,
           regexp_full_match(v, '[+-]?\d+') AS is_integer,
           regexp_full_match(v, '[+-]?\d+(\.\d+)?') AS is_number,
           regexp_full_match(v, '\d{4}-\d\d-\d\d') AND (try_cast(v AS DATE) IS NOT NULL OR v IS NULL)
               AS is_date
    FROM split, range(1, 7) positions(i)
)
SELECT file_name, column_name, count(v) AS n_values, count(*) FILTER (is_integer) AS n_integer,
       count(*) FILTER (is_number) AS n_number, count(*) FILTER (is_date) AS n_date,
       CASE WHEN bool_and(is_integer) THEN 'bigint' WHEN bool_and(is_number) THEN 'double'
            WHEN bool_and(is_date) THEN 'date' ELSE 'string' END AS inferred_type,
       CASE WHEN bool_and(is_integer) FILTER (in_head) THEN 'bigint'
            WHEN bool_and(is_number) FILTER (in_head) THEN 'double'
            WHEN bool_and(is_date) FILTER (in_head) THEN 'date' ELSE 'string' END AS head_type
FROM cells GROUP BY file_name, column_name
