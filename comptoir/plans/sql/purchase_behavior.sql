-- Uses: order_facts
SELECT installments, count(*) AS orders, avg(payment) AS aov, avg(item_count) AS mean_items,
       avg((payment_count > 1)::INTEGER) AS split_share
FROM order_facts
LEFT JOIN (SELECT order_id, max(payment_installments) AS installments FROM raw_payments GROUP BY ALL) USING (order_id)
GROUP BY ALL
