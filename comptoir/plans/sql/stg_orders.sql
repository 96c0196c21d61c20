-- Every raw order row with a default status and its purchase year and month.
SELECT order_id, customer_id, ifnull(order_status, 'unknown') AS order_status,
       order_purchase_timestamp AS ordered_at, order_approved_at AS approved_at,
       order_delivered_timestamp AS delivered_at,
       CAST(year(ordered_at) AS INTEGER) AS annee_de_commande, CAST(month(ordered_at) AS INTEGER) AS mois_de_commande
FROM raw_orders
