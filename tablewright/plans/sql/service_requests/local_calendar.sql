SELECT request_id, year(t) AS cal_year, quarter(t) AS cal_quarter, month(t) AS cal_month,
       day(t) AS cal_day, hour(t) AS cal_hour, dayofyear(t) AS day_of_year, week(t) AS iso_week,
       isodow(t) AS iso_weekday, dayname(t) AS day_name, isodow(t) >= 6 AS is_weekend,
       date_trunc('month', t)::DATE AS month_start, date_trunc('week', t)::DATE AS week_start,
       timezone('America/New_York', timezone('UTC', t)) AS new_york,
       timezone('America/Los_Angeles', timezone('UTC', t)) AS los_angeles,
       timezone('Europe/London', timezone('UTC', t)) AS london,
       timezone('Asia/Tokyo', timezone('UTC', t)) AS tokyo
FROM (SELECT DISTINCT request_id, received_at AS t FROM api_requests)
