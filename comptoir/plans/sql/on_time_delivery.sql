-- Uses: calendar_orders
WITH judged AS (
    SELECT etat, month, delivered_at::DATE - promise AS lateness
    FROM calendar_orders
    JOIN (SELECT order_id, max(order_estimated_delivery_date) AS promise FROM raw_orders GROUP BY ALL) USING (order_id)
)
SELECT etat, month, count(*) AS delivered_orders, count(*) FILTER (lateness > 0) AS late_orders,
       (delivered_orders - late_orders) / delivered_orders AS on_time_rate,
       avg(lateness) FILTER (lateness > 0) AS mean_days_late
FROM judged WHERE lateness IS NOT NULL GROUP BY etat, month
