-- Uses: categorised_lines
WITH points AS (
    SELECT category, (sum(price) * 100)::BIGINT / count(*) / 100 AS x, count(*) AS y
    FROM categorised_lines WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY category, product_id
)
SELECT category, count(*) AS products,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM points GROUP BY ALL
