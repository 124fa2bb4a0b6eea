WITH entries AS (
    SELECT output_id, model_name, y_true, unnest(range(10)) AS class_id, unnest(logits)::DOUBLE AS logit
    FROM model_outputs WHERE len(logits) = 10 AND len([x FOR x IN logits IF isfinite(x)]) = 10
), shifted AS (
    SELECT *, logit - max(logit) OVER (PARTITION BY output_id) AS gap,
           row_number() OVER (PARTITION BY output_id ORDER BY logit DESC, class_id) AS place
    FROM entries
), softmax AS (
    SELECT *, gap - ln(sum(exp(gap)) OVER (PARTITION BY output_id)) AS log_probability FROM shifted
), samples AS (
    SELECT model_name, y_true, arg_min(class_id, place) AS y_pred,
           -max(log_probability) FILTER (class_id = y_true) AS loss
    FROM softmax WHERE y_true BETWEEN 0 AND 9 GROUP BY output_id, model_name, y_true
), cells AS (
    SELECT model_name, t, p, count(*) FILTER (y_true = t AND y_pred = p) AS n,
           count(*) FILTER (y_pred = t) AS claimed, avg((y_true = y_pred)::INT) AS accuracy,
           avg(loss) AS loss
    FROM samples, range(10) truths(t), range(10) predictions(p) GROUP BY model_name, t, p
), classes AS (
    SELECT model_name, t AS class_id, sum(n)::BIGINT AS support, list(n ORDER BY p) AS confusion,
           sum(n) FILTER (t = p) / greatest(max(claimed), 1) AS precision,
           sum(n) FILTER (t = p) / greatest(sum(n), 1) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           max(accuracy) AS accuracy, max(loss) AS loss
    FROM cells GROUP BY model_name, t
)
SELECT model_name, class_id, support, confusion,
       [n / greatest(support, 1) FOR n IN confusion] AS confusion_share, precision, recall, f1,
       accuracy, avg(f1) OVER (PARTITION BY model_name) AS macro_f1, loss
FROM classes
