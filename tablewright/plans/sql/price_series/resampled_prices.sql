WITH quotes AS (
    SELECT *, quoted_at::DATE AS day FROM price_history WHERE isfinite(price)
), days AS (
    SELECT product_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM quotes GROUP BY product_id
), labelled AS (
    SELECT *, unnest(['business_day', 'week', 'month', 'quarter']) AS grain,
           unnest([day - greatest(isodow(day) - 5, 0)::INT, day + (7 - isodow(day))::INT, last_day(day),
                   last_day(make_date(year(day), 3 * quarter(day), 1))]) AS period_label
    FROM days
)
SELECT product_id, grain, period_label, count(price) AS n, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price,
       last(price ORDER BY quoted_at NULLS FIRST, quote_id) AS last_price
FROM labelled LEFT JOIN quotes USING (product_id, day) GROUP BY ALL
