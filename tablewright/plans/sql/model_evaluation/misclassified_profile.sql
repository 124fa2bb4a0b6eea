WITH scores AS (
    SELECT *, (y_proba >= 0.5)::INT AS y_pred FROM model_outputs
    WHERE y_true IN (0, 1) AND y_proba BETWEEN 0 AND 1 AND NOT isnan(y_proba)
), wrong AS (
    SELECT model_name, output_id, unnest(['feature_1', 'feature_2']) AS feature,
           unnest([if(isfinite(x), x, NULL) FOR x IN [feature_1, feature_2]]) AS value
    FROM scores WHERE y_pred != y_true
)
SELECT model_name, feature, count(*) AS errors, list(output_id ORDER BY output_id)[:5] AS first_errors,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM wrong GROUP BY model_name, feature
