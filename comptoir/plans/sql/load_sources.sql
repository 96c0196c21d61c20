-- Every raw column with its place, type, rows and nulls.
WITH profiles(table_name, layout, counts) AS (
    SELECT 'raw_orders', (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM raw_orders)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM raw_orders)
    UNION ALL
    SELECT 'raw_order_items', (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM raw_order_items)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM raw_order_items)
    UNION ALL
    SELECT 'raw_payments', (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM raw_payments)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM raw_payments)
    UNION ALL
    SELECT 'raw_customers', (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM raw_customers)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM raw_customers)
    UNION ALL
    SELECT 'raw_products', (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM raw_products)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM raw_products)
)
SELECT table_name, layout[place][1] AS column_name, place::INTEGER AS column_no,
       CASE layout[place][2] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(layout[place][2]) END AS data_type,
       counts[1] AS row_count, counts[1] - counts[place + 1] AS null_count
FROM (SELECT *, generate_subscripts(layout, 1) AS place FROM profiles)
