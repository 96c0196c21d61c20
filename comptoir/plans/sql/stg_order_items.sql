-- Every order line in cents. Going through text rounds a double as it is written.
SELECT order_id, product_id,
       TRY_CAST(CAST(COLUMNS(['price', 'shipping_charges', 'total_item_amount']) AS VARCHAR) AS DECIMAL(10, 2))
FROM (
    SELECT order_id, product_id, ifnull(line.price, 0) AS price, ifnull(line.shipping_charges, 0) AS shipping_charges,
           ifnull(line.price, 0) + ifnull(line.shipping_charges, 0) AS total_item_amount
    FROM raw_order_items AS line
)
