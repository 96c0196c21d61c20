-- Every order row with each of its customer rows, payments, lines and their product rows.
-- Uses: stg_orders, stg_customers, stg_payments, stg_order_items, stg_products
SELECT order_id, customer_id, order_status, ordered_at, annee_de_commande, mois_de_commande, city, etat, city_etat,
       product_id, category, price, shipping_charges, total_item_amount, payment, typepaiement
FROM stg_orders
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN stg_payments USING (order_id)
LEFT JOIN (FROM stg_order_items LEFT JOIN stg_products USING (product_id)) USING (order_id)
