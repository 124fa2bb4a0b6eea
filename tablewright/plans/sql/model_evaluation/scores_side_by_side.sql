WITH numbered AS (
    SELECT model_name, output_id, if(isnan(y_proba), NULL, y_proba) AS proba,
           row_number() OVER (PARTITION BY model_name ORDER BY output_id) - 1 AS row_index
    FROM model_outputs
)
SELECT row_index, l.output_id AS left_id, l.proba AS left_proba, r.output_id AS right_id,
       r.proba AS right_proba
FROM (FROM numbered WHERE model_name = 'churn_boosted') l
FULL JOIN (FROM numbered WHERE model_name = 'churn_linear') r USING (row_index)
