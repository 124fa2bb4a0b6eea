WITH scores AS (
    SELECT *, (y_proba >= 0.5)::INT AS y_pred FROM model_outputs
    WHERE y_true IN (0, 1) AND y_proba BETWEEN 0 AND 1 AND NOT isnan(y_proba)
), curve AS (
    SELECT DISTINCT model_name, y_proba AS threshold, (sum(y_true) OVER above)::BIGINT AS tp,
           (sum(1 - y_true) OVER above)::BIGINT AS fp,
           tp / nullif(sum(y_true) OVER model, 0) AS tpr,
           fp / nullif(sum(1 - y_true) OVER model, 0) AS fpr, tp / (tp + fp) AS precision
    FROM scores WINDOW model AS (PARTITION BY model_name), above AS (model ORDER BY y_proba DESC)
)
SELECT * FROM curve
