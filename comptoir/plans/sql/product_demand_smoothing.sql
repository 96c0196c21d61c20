-- The smoothing recurrence, one month at a time.
-- Uses: calendar_orders
WITH RECURSIVE sold AS (
    SELECT product_id, year(month) * 12 + month(month) AS period, count(*) AS units
    FROM raw_order_items JOIN calendar_orders USING (order_id)
    WHERE product_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
), smoothed(product_id, reached, months, level, trend) AS (
    SELECT product_id, min(period), 1, arg_min(units, period)::DOUBLE, 0::DOUBLE FROM sold GROUP BY product_id
    UNION ALL
    SELECT smoothed.product_id, reached + 1, months + 1, 0.5 * ifnull(units, 0) + 0.5 * (level + trend) AS new_level,
           0.25 * (new_level - level) + 0.75 * trend
    FROM smoothed LEFT JOIN sold ON sold.product_id = smoothed.product_id AND period = reached + 1
    WHERE reached < (SELECT max(period) FROM sold)
)
SELECT product_id, months, level, trend, greatest(level + trend, 0) AS next_units
FROM smoothed WHERE reached = (SELECT max(period) FROM sold)
