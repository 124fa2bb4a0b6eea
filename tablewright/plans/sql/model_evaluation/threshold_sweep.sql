WITH scores AS (
    SELECT *, (y_proba >= 0.5)::INT AS y_pred FROM model_outputs
    WHERE y_true IN (0, 1) AND y_proba BETWEEN 0 AND 1 AND NOT isnan(y_proba)
), thresholds AS (
    SELECT step, (245 + 90 * step) / 4900 AS threshold FROM range(50) steps(step)
), counts AS (
    SELECT model_name, step, threshold, count(*) FILTER (y_true = 1 AND y_proba >= threshold) AS tp,
           count(*) FILTER (y_true = 0 AND y_proba >= threshold) AS fp,
           count(*) FILTER (y_true = 1 AND y_proba < threshold) AS fn,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM scores, thresholds GROUP BY model_name, step, threshold
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, step) = 1 AS is_best FROM counts
