-- Every order row with each of its customer rows and its days to delivery.
-- Uses: stg_orders, stg_customers
SELECT order_id, listed.customer_id, city, etat, ordered_at, delivered_at,
       delivered_at::DATE - ordered_at::DATE AS delai_livraison
FROM stg_orders LEFT JOIN stg_customers AS listed USING (customer_id)
