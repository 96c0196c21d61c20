-- Uses: int_sales
FROM int_sales SELECT order_id, ordered_at, annee_de_commande, mois_de_commande, total_item_amount, payment
