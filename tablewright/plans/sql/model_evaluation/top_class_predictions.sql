WITH entries AS (
    SELECT output_id, model_name, y_true, unnest(range(10)) AS class_id, unnest(logits)::DOUBLE AS logit
    FROM model_outputs WHERE len(logits) = 10 AND len([x FOR x IN logits IF isfinite(x)]) = 10
), shifted AS (
    SELECT *, logit - max(logit) OVER (PARTITION BY output_id) AS gap,
           row_number() OVER (PARTITION BY output_id ORDER BY logit DESC, class_id) AS place
    FROM entries
), softmax AS (
    SELECT *, gap - ln(sum(exp(gap)) OVER (PARTITION BY output_id)) AS log_probability FROM shifted
)
SELECT output_id, place, class_id, exp(log_probability) AS probability, class_id = y_true AS is_true
FROM softmax WHERE place <= 3
