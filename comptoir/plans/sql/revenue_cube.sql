-- Uses: calendar_orders
SELECT month, etat, order_status,
       grouping(month) = 1 AS all_months, grouping(etat) = 1 AS all_states, grouping(order_status) = 1 AS all_statuses,
       sum(payment) AS revenue, count(*) AS orders, count(DISTINCT customer_id) AS customers, avg(payment) AS aov
FROM calendar_orders GROUP BY CUBE (month, etat, order_status) HAVING count(*) > 0
