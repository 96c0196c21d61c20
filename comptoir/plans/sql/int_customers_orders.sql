-- The sales fact from the customer's side.
-- Uses: int_sales, state_names
SELECT customer_id, order_id, ordered_at, etat, ifnull(full_name, etat) AS etat_1, city, city_etat,
       payment, typepaiement
FROM int_sales LEFT JOIN state_names USING (etat)
