-- Both states of the table, each summed from scratch.
-- Uses: merge_order_updates, stg_payments
SELECT year(order_purchase_timestamp)::INTEGER AS annee, month(order_purchase_timestamp)::INTEGER AS mois,
       sum(payment) FILTER (NOT merged) AS ca_before, sum(payment) FILTER (merged) AS ca_after
FROM (SELECT *, false AS merged FROM raw_orders UNION ALL SELECT *, true FROM merge_order_updates)
JOIN stg_payments USING (order_id) GROUP BY ALL
