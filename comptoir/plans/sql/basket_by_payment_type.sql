-- Uses: order_facts, stg_payments
SELECT typepaiement, count(*) AS orders, avg(payment) AS aov
FROM order_facts JOIN (SELECT DISTINCT order_id, typepaiement FROM stg_payments) USING (order_id) GROUP BY ALL
