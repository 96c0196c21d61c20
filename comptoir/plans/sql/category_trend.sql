-- Uses: categorised_lines, calendar_orders
SELECT category, month, sum(total_item_amount) AS revenue, count(*) AS units,
       sum(sum(total_item_amount)) OVER (PARTITION BY category ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING)
           AS revenue_3m
FROM categorised_lines JOIN calendar_orders USING (order_id) WHERE month IS NOT NULL GROUP BY category, month
