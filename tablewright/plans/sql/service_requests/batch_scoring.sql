WITH bodies AS (
    SELECT DISTINCT request_id, endpoint, if(json_valid(body), body, NULL)::JSON AS j FROM api_requests
    WHERE endpoint IN ('/predict', '/predict_batch')
), lists AS (
    SELECT request_id, if(endpoint = '/predict', [j], json_extract(j, '$.items[*]')) AS items FROM bodies
), records AS (
    SELECT request_id, unnest(range(len(items))) AS item_index, unnest(items) AS item
    FROM lists WHERE len(items) <= 200
), typed AS (
    SELECT *, try_cast(item ->> 'age' AS DOUBLE) AS age, try_cast(item ->> 'income' AS DOUBLE) AS income,
           -3.5 + income / 50000 + age / 80 + if((item ->> 'vip') = 'true', 0.6, 0) AS z,
           1 / (1 + 2.71828 ^ (-z)) AS probability, round(z, 9) >= 0 AS buys,
           age BETWEEN 0 AND 120 AND age = floor(age) AND isfinite(income) AND income >= 0
               AND coalesce(json_type(item, '$.vip'), 'BOOLEAN') = 'BOOLEAN' AS is_valid
    FROM records
), scored AS (
    SELECT * FROM typed QUALIFY bool_and(is_valid IS TRUE) OVER (PARTITION BY request_id)
)
SELECT request_id, item_index, round(probability, 4) AS score, if(buys, 'buy', 'not_buy') AS label
FROM scored
