-- Uses: stg_orders, stg_order_items
SELECT make_date(year(ordered_at), 1, 1)::TIMESTAMP AS annee_de_commande,
       make_date(year(ordered_at), month(ordered_at), 1)::TIMESTAMP AS mois_de_commande,
       count(DISTINCT order_id) AS nombre_de_commandes, sum(total_item_amount) AS ca_total,
       ca_total / nullif(count(total_item_amount), 0) AS panier_moyen
FROM stg_orders JOIN stg_order_items USING (order_id) GROUP BY 1, 2 ORDER BY 2
