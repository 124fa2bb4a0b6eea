WITH counted AS (
    SELECT column_name, category, count(*) AS n, count(*) FILTER (defaulted IN (0, 1)) AS labelled,
           avg(defaulted) FILTER (defaulted IN (0, 1)) AS p
    FROM credit_applications
    UNPIVOT (category FOR column_name IN (region, channel, home_ownership, loan_purpose, grade))
    GROUP BY ALL
)
SELECT column_name, category, n, n / sum(n) OVER c AS share, count(*) OVER c AS cardinality,
       row_number() OVER (c ORDER BY n DESC, category) AS place, labelled, p AS default_rate,
       p - 1.96 * sqrt(p * (1 - p) / labelled) AS ci_low,
       p + 1.96 * sqrt(p * (1 - p) / labelled) AS ci_high
FROM counted WINDOW c AS (PARTITION BY column_name)
