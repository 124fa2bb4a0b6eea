WITH cells AS (
    SELECT *, value IS NULL AS is_null,
           value IS NULL OR value IN ('nan', '-nan') AND subject NOT IN (
               'region', 'channel', 'home_ownership', 'loan_purpose', 'grade') AS is_missing
    FROM (SELECT columns(*)::TEXT FROM credit_applications)
    UNPIVOT INCLUDE NULLS (value FOR subject IN (columns(* EXCLUDE (application_id))))
), rules AS (
    SELECT unnest(['(any)', '(all)', '(age or income)']) AS rule,
           unnest([bool_or(is_missing), bool_and(is_missing),
                   bool_or(is_missing AND subject IN ('age', 'income'))]) AS is_missing
    FROM cells GROUP BY application_id
)
SELECT subject, count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (is_missing AND NOT is_null) AS nan_count,
       count(*) FILTER (is_missing) AS missing, 100 * missing / count(*) AS missing_pct,
       count(*) - missing >= count(*) // 2 AS keep_column
FROM cells GROUP BY subject
UNION ALL
SELECT rule, NULL, NULL, count(*) FILTER (is_missing), 100 * avg(is_missing::INT), NULL
FROM rules GROUP BY rule
