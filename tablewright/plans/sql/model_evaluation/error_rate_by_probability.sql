WITH scores AS (
    SELECT *, (y_proba >= 0.5)::INT AS y_pred FROM model_outputs
    WHERE y_true IN (0, 1) AND y_proba BETWEEN 0 AND 1 AND NOT isnan(y_proba)
), binned AS (
    SELECT *, (y_proba > bin / 10 OR bin = 0) AND y_proba <= (bin + 1) / 10 AS inside
    FROM scores, range(10) bins(bin)
)
SELECT model_name, bin, count(*) FILTER (inside) AS n,
       count(*) FILTER (inside AND y_pred != y_true) AS errors, errors / nullif(n, 0) AS error_rate,
       avg(y_true) FILTER (inside) AS positive_rate,
       avg(if(y_pred = 1, y_proba, 1 - y_proba)) FILTER (inside) AS mean_confidence
FROM binned GROUP BY model_name, bin
