WITH parsed AS (
    SELECT regexp_extract(line, 'user=([\pL\p{Nd}_]+)', 1) AS user_name,
           try_cast(regexp_extract(line, 'duration_ms=([0-9]+)', 1) AS BIGINT) AS ms,
           try_strptime(regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), '%Y-%m-%d %H:%M:%S')
               AS logged_at
    FROM raw_lines WHERE feed = 'app_log'
)
SELECT user_name, count(*) AS n_events, avg(ms) AS avg_ms, max(ms) AS max_ms,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM parsed WHERE user_name != '' GROUP BY user_name
