-- Uses: order_facts
SELECT customer_id, count(*) AS orders, sum(payment) AS ca_total, avg(payment) AS aov,
       min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at, count(*) >= 2 AS is_repeat
FROM order_facts WHERE customer_id IS NOT NULL GROUP BY ALL
