-- Every payment meets every positive line of its order.
-- Uses: categorised_lines, stg_payments
WITH lines AS (
    SELECT order_id, category, total_item_amount / sum(total_item_amount) OVER (PARTITION BY order_id) AS portion
    FROM categorised_lines WHERE total_item_amount > 0
)
SELECT category, typepaiement, sum(payment * ifnull(portion, 1)) AS revenue, count(DISTINCT order_id) AS orders
FROM stg_payments LEFT JOIN lines USING (order_id) GROUP BY ALL
