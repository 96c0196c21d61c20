-- Uses: calendar_orders
SELECT month, count(*) AS orders, count(approved_at) AS approved_orders, count(delivered_at) AS delivered_orders,
       count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS abandoned_orders,
       ifnull(sum(payment) FILTER (order_status IN ('canceled', 'unavailable')), 0) AS abandoned_revenue,
       avg(date_sub('second', ordered_at, approved_at)) / 3600 AS mean_hours_to_approval
FROM calendar_orders GROUP BY month
