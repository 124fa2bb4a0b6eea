WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM raw_lines
    WHERE feed = 'users_csv' AND line NOT IN ('', 'user_id,signup_date,age,city,income,is_paid')
), texts AS (
    SELECT [if(field IN ('', 'N/A'), NULL, field) FOR field IN fields] AS f FROM split
), typed AS (
    SELECT f[1] AS user_id,
           [try_strptime(f[2], ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d', '%d %b %Y', '%Y-%m-%d %H:%M:%S'])
            FOR shape IN ['\d{4}(-\d\d-\d\d( \d\d:\d\d:\d\d)?|/\d\d/\d\d)', '\d\d( \w{3} |/\d\d/)\d{4}']
            IF regexp_full_match(f[2], shape)][1]::DATE AS signup_date,
           try_cast(regexp_extract(f[3], '^ *([+-]?\d+) *$', 1) AS INT) AS age, f[4] AS city,
           try_cast(regexp_extract(f[5], '^ *([+-]?[\d.]+(e[+-]?\d+)?) *$', 1) AS DOUBLE) AS income,
           try_cast(regexp_extract(f[6], '^ *([+-]?\d+) *$', 1) AS INT) AS is_paid,
           len(f) != 6 OR list_count(f) > list_count(
               [user_id, signup_date::TEXT, age::TEXT, city, income::TEXT, is_paid::TEXT]) AS is_bad
    FROM texts
)
SELECT * FROM typed
