SELECT date_trunc('hour', order_purchase_timestamp) AS hour_start, etat, count(DISTINCT order_id) AS orders
FROM raw_orders
LEFT JOIN (SELECT customer_id, max(customer_state) AS etat FROM raw_customers GROUP BY ALL) USING (customer_id)
WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY ALL
