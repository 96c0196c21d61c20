-- Uses: stg_orders, stg_customers, stg_order_items, stg_payments, stg_products
-- Uses: int_sales, int_delivery, int_customers_orders
FROM (
    SELECT 'stg_orders', string_agg(column_name, ','), (SELECT count(*) FROM stg_orders)
    FROM (DESCRIBE FROM stg_orders)
    UNION ALL
    SELECT 'stg_customers', string_agg(column_name, ','), (SELECT count(*) FROM stg_customers)
    FROM (DESCRIBE FROM stg_customers)
    UNION ALL
    SELECT 'stg_order_items', string_agg(column_name, ','), (SELECT count(*) FROM stg_order_items)
    FROM (DESCRIBE FROM stg_order_items)
    UNION ALL
    SELECT 'stg_payments', string_agg(column_name, ','), (SELECT count(*) FROM stg_payments)
    FROM (DESCRIBE FROM stg_payments)
    UNION ALL
    SELECT 'stg_products', string_agg(column_name, ','), (SELECT count(*) FROM stg_products)
    FROM (DESCRIBE FROM stg_products)
    UNION ALL
    SELECT 'int_sales', string_agg(column_name, ','), (SELECT count(*) FROM int_sales)
    FROM (DESCRIBE FROM int_sales)
    UNION ALL
    SELECT 'int_delivery', string_agg(column_name, ','), (SELECT count(*) FROM int_delivery)
    FROM (DESCRIBE FROM int_delivery)
    UNION ALL
    SELECT 'int_customers_orders', string_agg(column_name, ','), (SELECT count(*) FROM int_customers_orders)
    FROM (DESCRIBE FROM int_customers_orders)
) AS views(view_name, column_names, row_count)
