SELECT coalesce(region, 'Total') AS region, grouping(region) = 1 AS is_total,
       count(*) FILTER (grade = 'A') AS n_a,
       count(*) FILTER (grade = 'B') AS n_b,
       count(*) FILTER (grade = 'C') AS n_c,
       count(*) FILTER (grade = 'D') AS n_d,
       count(*) FILTER (grade = 'E') AS n_e,
       count(*) AS n_total,
       n_a / nullif(n_total, 0) AS share_a,
       n_b / nullif(n_total, 0) AS share_b,
       n_c / nullif(n_total, 0) AS share_c,
       n_d / nullif(n_total, 0) AS share_d,
       n_e / nullif(n_total, 0) AS share_e
FROM credit_applications WHERE region IS NOT NULL AND grade IN ('A', 'B', 'C', 'D', 'E')
GROUP BY ROLLUP (region)
