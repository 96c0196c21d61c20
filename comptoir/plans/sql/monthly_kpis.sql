-- Uses: calendar_orders
SELECT month, sum(payment) AS revenue, count(*) AS orders, avg(payment) AS aov FROM calendar_orders GROUP BY ALL
