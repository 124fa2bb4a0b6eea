SELECT line_id, file_name,
       try_strptime(regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), '%Y-%m-%d %H:%M:%S')
           AS logged_at,
       nullif(regexp_extract(line, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d ([\pL\p{Nd}_]+)', 1), '') AS level,
       nullif(regexp_extract(line, 'user=([\pL\p{Nd}_]+)', 1), '') AS user_name,
       nullif(regexp_extract(line, 'action=([\pL\p{Nd}_]+)', 1), '') AS action,
       try_cast(regexp_extract(line, 'duration_ms=([0-9]+)', 1) AS BIGINT) AS duration_ms
FROM raw_lines WHERE feed = 'app_log'
