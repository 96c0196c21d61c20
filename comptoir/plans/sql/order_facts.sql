-- One row per order id, with lines and payments counted once.
-- Uses: stg_orders, stg_customers, stg_payments, stg_order_items
WITH winners AS (
    FROM stg_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY delivered_at DESC, approved_at DESC, ordered_at DESC, order_status DESC, customer_id DESC
    ) = 1
), places AS (
    FROM stg_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY etat DESC, city DESC) = 1
), lines AS (
    SELECT order_id, count(*) AS n, sum(total_item_amount) AS amount FROM stg_order_items GROUP BY ALL
), paid AS (
    SELECT order_id, count(*) AS n, sum(payment) AS amount FROM stg_payments GROUP BY ALL
)
SELECT winners.*, city, etat, city_etat, delivered_at::DATE - ordered_at::DATE AS delai_livraison,
       ifnull(lines.n, 0) AS item_count, ifnull(lines.amount, 0) AS item_amount,
       ifnull(paid.n, 0) AS payment_count, ifnull(paid.amount, 0) AS payment
FROM winners LEFT JOIN places USING (customer_id) LEFT JOIN lines USING (order_id) LEFT JOIN paid USING (order_id)
