-- Uses: merge_order_updates, stg_customers
SELECT order_id, listed.customer_id, city, etat, order_purchase_timestamp AS ordered_at,
       order_delivered_timestamp AS delivered_at, delivered_at::DATE - ordered_at::DATE AS delai_livraison
FROM merge_order_updates LEFT JOIN stg_customers AS listed USING (customer_id)
