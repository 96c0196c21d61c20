-- Every order line with exactly one category.
-- Uses: stg_order_items, stg_products
SELECT stg_order_items.*, ifnull(smallest, 'unknown') AS category
FROM stg_order_items
LEFT JOIN (SELECT product_id, min(category) AS smallest FROM stg_products GROUP BY ALL) USING (product_id)
