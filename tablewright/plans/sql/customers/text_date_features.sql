SELECT customer_id, string_split(string_split(email, '@')[2], '.')[1] AS email_domain,
       length(email) AS email_len,
       try_cast(regexp_extract(email, 'user([0-9]+)@', 1) AS BIGINT) AS user_number,
       (note ILIKE '%vip%')::INT AS is_vip, (note ILIKE '%churn%')::INT AS is_churn_risk,
       len(regexp_extract_all(note, '[^\s\v\x{85}\p{Z}]+')) AS note_words,
       DATE '2024-01-01' - join_date AS days_since_join, year(join_date) AS join_year,
       month(join_date) AS join_month, quarter(join_date) AS join_quarter,
       isodow(join_date) - 1 AS join_weekday, (isodow(join_date) >= 6)::INT AS join_is_weekend
FROM shop_customers
