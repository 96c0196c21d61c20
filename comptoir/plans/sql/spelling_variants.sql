-- Uses: stg_orders, stg_customers, stg_payments, stg_products
SELECT model, column_name, variant, count(*) AS n_records,
       first_value(variant) OVER (
           PARTITION BY model, column_name, lower(trim(variant, ' ')) ORDER BY count(*) DESC, variant
       ) AS usual_spelling
FROM (
    SELECT 'stg_orders', 'order_status', order_status FROM stg_orders
    UNION ALL SELECT 'stg_customers', 'city', city FROM stg_customers
    UNION ALL SELECT 'stg_customers', 'etat', etat FROM stg_customers
    UNION ALL SELECT 'stg_payments', 'typepaiement', typepaiement FROM stg_payments
    UNION ALL SELECT 'stg_products', 'category', category FROM stg_products
) AS labels(model, column_name, variant)
WHERE variant IS NOT NULL GROUP BY model, column_name, variant QUALIFY variant <> usual_spelling
