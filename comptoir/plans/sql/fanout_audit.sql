-- Uses: mart_ca, calendar_orders
WITH mart AS (
    SELECT date_trunc('month', ordered_at)::DATE AS month, count(*) AS mart_rows,
           ifnull(sum(payment), 0) AS mart_payment, ifnull(sum(total_item_amount), 0) AS mart_item_amount
    FROM mart_ca GROUP BY ALL
)
SELECT mart.*, count(order_id) AS orders, ifnull(sum(payment), 0) AS true_payment,
       ifnull(sum(item_amount), 0) AS true_item_amount, mart_payment / nullif(sum(payment), 0) AS payment_inflation
FROM mart LEFT JOIN calendar_orders ON mart.month IS NOT DISTINCT FROM calendar_orders.month GROUP BY 1, 2, 3, 4
