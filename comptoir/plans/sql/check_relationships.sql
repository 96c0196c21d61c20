SELECT relation, missing_id, count(*) AS n_records
FROM (
    SELECT 'orders_customers' AS relation, customer_id AS missing_id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'items_orders', order_id FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'items_products', product_id FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'payments_orders', order_id FROM raw_payments ANTI JOIN raw_orders USING (order_id)
)
WHERE missing_id IS NOT NULL GROUP BY ALL
