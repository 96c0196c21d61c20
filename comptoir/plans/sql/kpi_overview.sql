-- Uses: order_facts
SELECT ifnull(sum(payment), 0) AS revenue, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       avg(payment) AS aov
FROM order_facts
