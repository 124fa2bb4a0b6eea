WITH numbered AS (
    SELECT *, if(isfinite(price), price, NULL) AS known, row_number() OVER (PARTITION BY product_id
               ORDER BY quoted_at, quote_id) AS i
    FROM price_history
), flanked AS (
    SELECT *, lag(known) OVER (PARTITION BY product_id ORDER BY i) AS previous,
           arg_max(known, i) OVER before AS a, max(i) FILTER (known IS NOT NULL) OVER before AS i_a,
           arg_min(known, i) OVER after AS b, min(i) FILTER (known IS NOT NULL) OVER after AS i_b
    FROM numbered
    WINDOW before AS (PARTITION BY product_id ORDER BY i),
           after AS (PARTITION BY product_id ORDER BY i DESC)
)
SELECT quote_id, product_id, a AS forward, b AS backward, coalesce(known, previous) AS forward_one,
       coalesce(known, a + (b - a) * (i - i_a) / (i_b - i_a), a) AS linear,
       CASE WHEN i - i_a <= i_b - i THEN a WHEN i - i_a > i_b - i THEN b END AS nearest
FROM flanked
