WITH bodies AS (
    SELECT DISTINCT request_id, if(json_valid(body), body, NULL)::JSON AS j FROM api_requests
    WHERE endpoint = '/credit/predict'
), checked AS (
    SELECT request_id, if(json_type(j) = 'OBJECT', [name FOR name IN [
        if(try_cast(j ->> 'age' AS DOUBLE) IN (SELECT * FROM range(18, 76)), NULL, 'age'),
        if(try_cast(j ->> 'income' AS DOUBLE) BETWEEN 15000 AND 300000, NULL, 'income'),
        if(try_cast(j ->> 'loan_amount' AS DOUBLE) BETWEEN 1000 AND 250000, NULL, 'loan_amount'),
        if(try_cast(j ->> 'credit_utilization' AS DOUBLE) BETWEEN 0 AND 1, NULL, 'credit_utilization'),
        if(try_cast(j ->> 'late_payments_12m' AS DOUBLE) BETWEEN 0 AND 15, NULL, 'late_payments_12m'),
        if((j ->> 'region') IN ('North', 'South', 'East', 'West'), NULL, 'region'),
        if((j ->> 'channel') IN ('Branch', 'Online', 'Partner'), NULL, 'channel')
    ] IF name IS NOT NULL], ['body']) AS failed_fields
    FROM bodies
)
SELECT request_id, len(failed_fields) = 0 AS accepted, failed_fields FROM checked
