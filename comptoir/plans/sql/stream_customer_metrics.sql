-- Uses: stg_orders, stg_payments
SELECT customer_id, max(latest) AS last_order_at, count(DISTINCT order_id) AS frequency,
       ifnull(sum(payment), 0) AS monetary
FROM (SELECT order_id, customer_id, max(ordered_at) AS latest FROM stg_orders GROUP BY ALL)
LEFT JOIN stg_payments USING (order_id)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
