-- Every catalogue row with a category.
SELECT product_id, ifnull(product_category_name, 'unknown') AS category FROM raw_products
