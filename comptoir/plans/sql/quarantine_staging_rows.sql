-- Uses: stg_orders, stg_customers, stg_products, stg_payments, stg_order_items, check_accepted_values
WITH judged AS (
    SELECT 'stg_orders' AS model, [
        if(order_id IS NULL, 'not_null:order_id', NULL),
        if(customer_id IS NULL, 'not_null:customer_id', NULL),
        if(count(order_id) OVER (PARTITION BY order_id) > 1, 'unique:order_id', NULL),
        if(order_status IN (SELECT value_field FROM check_accepted_values), 'accepted_values:order_status', NULL)
    ] AS failed FROM stg_orders
    UNION ALL SELECT 'stg_customers', [
        if(customer_id IS NULL, 'not_null:customer_id', NULL),
        if(city IS NULL, 'not_null:city', NULL),
        if(etat IS NULL, 'not_null:etat', NULL),
        if(count(customer_id) OVER (PARTITION BY customer_id) > 1, 'unique:customer_id', NULL)
    ] FROM stg_customers
    UNION ALL SELECT 'stg_products', [if(product_id IS NULL, 'not_null:product_id', NULL)] FROM stg_products
    UNION ALL SELECT 'stg_payments', [
        if(order_id IS NULL, 'not_null:order_id', NULL),
        if(payment IS NULL, 'not_null:payment', NULL),
        if(typepaiement IS NULL, 'not_null:typepaiement', NULL),
        if(payment < 0, 'expression:payment', NULL)
    ] FROM stg_payments
    UNION ALL SELECT 'stg_order_items', [
        if(order_id IS NULL, 'not_null:order_id', NULL),
        if(product_id IS NULL, 'not_null:product_id', NULL),
        if(price IS NULL, 'not_null:price', NULL),
        if(price < 0, 'expression:price', NULL)
    ] FROM stg_order_items
)
SELECT model, ifnull(array_to_string(list_sort(failed), ','), '') AS reasons, count(*) AS n_rows
FROM judged GROUP BY ALL
