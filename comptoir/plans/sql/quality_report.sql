-- Uses: stg_orders, stg_customers, stg_order_items, stg_payments, stg_products, int_sales, int_delivery
-- Uses: int_customers_orders, mart_ca, mart_10category_winners, mart_customer_metrics, mart_topcity
-- Uses: mart_avgbasket, mart_delivery_delay, mart_customer_rfm, check_accepted_values, check_unique, check_expression
WITH null_counts AS (
    SELECT 'stg_orders' AS model, count(*) - count(COLUMNS(['order_id', 'customer_id', 'order_status'])) FROM stg_orders
    UNION ALL BY NAME SELECT 'stg_customers' AS model, count(*) - count(COLUMNS(*)) FROM stg_customers
    UNION ALL BY NAME SELECT 'stg_products' AS model, count(*) - count(COLUMNS(*)) FROM stg_products
    UNION ALL BY NAME SELECT 'stg_payments' AS model, count(*) - count(COLUMNS(*)) FROM stg_payments
    UNION ALL BY NAME SELECT 'stg_order_items' AS model, count(*) - count(COLUMNS(['order_id', 'product_id', 'price']))
        FROM stg_order_items
    UNION ALL BY NAME SELECT 'int_sales' AS model, count(*) - count(COLUMNS(
        * EXCLUDE (annee_de_commande, mois_de_commande, city_etat, price, shipping_charges, typepaiement)
    )) FROM int_sales
    UNION ALL BY NAME SELECT 'int_delivery' AS model, count(*) - count(COLUMNS(* EXCLUDE (city, etat)))
        FROM int_delivery
    UNION ALL BY NAME SELECT 'int_customers_orders' AS model,
        count(*) - count(COLUMNS(* EXCLUDE (etat_1, city_etat, typepaiement))) FROM int_customers_orders
    UNION ALL BY NAME SELECT 'mart_ca' AS model, count(*) - count(COLUMNS(['order_id', 'total_item_amount', 'payment']))
        FROM mart_ca
    UNION ALL BY NAME SELECT 'mart_10category_winners' AS model, count(*) - count(COLUMNS(*))
        FROM mart_10category_winners
    UNION ALL BY NAME SELECT 'mart_customer_metrics' AS model, count(*) - count(COLUMNS(['customer_id', 'payment']))
        FROM mart_customer_metrics
    UNION ALL BY NAME SELECT 'mart_topcity' AS model, count(*) - count(COLUMNS(* EXCLUDE (city_etat))) FROM mart_topcity
    UNION ALL BY NAME SELECT 'mart_avgbasket' AS model, count(*) - count(COLUMNS(*)) FROM mart_avgbasket
    UNION ALL BY NAME SELECT 'mart_delivery_delay' AS model, count(*) - count(COLUMNS(['order_id']))
        FROM mart_delivery_delay
    UNION ALL BY NAME SELECT 'mart_customer_rfm' AS model,
        count(*) - count(COLUMNS(* EXCLUDE (r_score, f_score, m_score))) FROM mart_customer_rfm
), verdicts AS (
    SELECT model, 'not_null' AS check_name, target, failures
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (model)) INTO NAME target VALUE failures)
    UNION ALL SELECT 'stg_orders', 'unique', 'order_id', count(*)
        FROM (SELECT 1 FROM stg_orders GROUP BY order_id HAVING count(order_id) > 1)
    UNION ALL SELECT 'stg_customers', 'unique', 'customer_id', count(*)
        FROM (SELECT 1 FROM stg_customers GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL SELECT 'mart_customer_rfm', 'unique', 'customer_id', count(*)
        FROM (SELECT 1 FROM mart_customer_rfm GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL SELECT 'mart_customer_metrics', 'unique', 'customer_id', count(*) FROM check_unique
    UNION ALL SELECT 'stg_orders', 'accepted_values', 'order_status', count(*) FROM check_accepted_values
    UNION ALL SELECT 'mart_customer_rfm', 'accepted_values', 'segment', count(DISTINCT segment)
        FROM mart_customer_rfm ANTI JOIN segment_labels USING (segment)
    UNION ALL SELECT 'stg_payments', 'expression', 'payment', count(*) FROM check_expression
    UNION ALL SELECT 'stg_order_items', 'expression', 'price', count(*) FROM stg_order_items WHERE price < 0
)
SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error FROM verdicts
