-- Every order line in cents, gaps left as they are.
SELECT order_id, product_id,
       TRY_CAST(CAST(line.price AS VARCHAR) AS DECIMAL(10, 2)) AS price,
       TRY_CAST(CAST(line.shipping_charges AS VARCHAR) AS DECIMAL(10, 2)) AS shipping_charges,
       line.price + line.shipping_charges AS total_item_amount
FROM raw_order_items AS line
