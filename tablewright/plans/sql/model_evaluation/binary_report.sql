WITH scores AS (
    SELECT *, (y_proba >= 0.5)::INT AS y_pred FROM model_outputs
    WHERE y_true IN (0, 1) AND y_proba BETWEEN 0 AND 1 AND NOT isnan(y_proba)
), curve AS (
    SELECT DISTINCT model_name, y_proba AS threshold, (sum(y_true) OVER above)::BIGINT AS tp,
           (sum(1 - y_true) OVER above)::BIGINT AS fp,
           tp / nullif(sum(y_true) OVER model, 0) AS tpr,
           fp / nullif(sum(1 - y_true) OVER model, 0) AS fpr, tp / (tp + fp) AS precision
    FROM scores WINDOW model AS (PARTITION BY model_name), above AS (model ORDER BY y_proba DESC)
), steps AS (
    SELECT *, lag(tpr, 1, 0) OVER w AS tpr_0, lag(fpr, 1, 0) OVER w AS fpr_0,
           lag(precision, 1, 1) OVER w AS precision_0
    FROM curve WHERE tpr IS NOT NULL AND fpr IS NOT NULL
    WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC)
), areas AS (
    SELECT model_name, sum((fpr - fpr_0) * (tpr + tpr_0) / 2) AS roc_auc,
           sum((tpr - tpr_0) * (precision + precision_0) / 2) AS pr_auc,
           sum((tpr - tpr_0) * precision) AS average_precision
    FROM steps GROUP BY model_name
), counts AS (
    SELECT model_name, count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp,
           count(*) FILTER (y_true < y_pred) AS fp, count(*) FILTER (y_true > y_pred) AS fn,
           count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn, avg((y_true = y_pred)::INT) AS accuracy,
           tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM scores GROUP BY model_name
)
SELECT * FROM counts LEFT JOIN areas USING (model_name)
