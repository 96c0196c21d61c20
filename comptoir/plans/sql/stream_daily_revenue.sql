-- Uses: stg_orders, stg_payments
SELECT ordered_at::DATE AS jour, sum(payment) AS ca, count(*) AS payments
FROM stg_orders JOIN stg_payments USING (order_id) GROUP BY ALL
