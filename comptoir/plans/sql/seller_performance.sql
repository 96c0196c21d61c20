-- Uses: order_facts
WITH sales AS (
    SELECT order_id, seller_id, count(*) AS lines,
           sum(TRY_CAST(CAST(ifnull(price, 0) + ifnull(shipping_charges, 0) AS VARCHAR) AS DECIMAL(10, 2))) AS amount
    FROM raw_order_items WHERE seller_id IS NOT NULL GROUP BY ALL
), promises AS (
    SELECT order_id, max(order_estimated_delivery_date) AS promise FROM raw_orders GROUP BY ALL
)
SELECT seller_id, count(*) AS orders, sum(lines)::BIGINT AS units, sum(amount) AS revenue,
       avg(delai_livraison) AS mean_days, avg((delivered_at::DATE > promise)::INTEGER) AS late_rate
FROM sales JOIN order_facts USING (order_id) JOIN promises USING (order_id) GROUP BY seller_id
