-- Every mart column with its place, type, rows and nulls.
-- Uses: mart_general, mart_ca, mart_10category_winners, mart_customer_metrics, mart_topcity
-- Uses: mart_avgbasket, mart_delivery_delay, mart_customer_rfm
WITH profiles(mart, layout, counts) AS (
    SELECT 'mart_general', (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM mart_general)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_general)
    UNION ALL
    SELECT 'mart_ca', (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM mart_ca)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_ca)
    UNION ALL
    SELECT 'mart_10category_winners',
           (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM mart_10category_winners)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_10category_winners)
    UNION ALL
    SELECT 'mart_customer_metrics',
           (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM mart_customer_metrics)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_customer_metrics)
    UNION ALL
    SELECT 'mart_topcity', (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM mart_topcity)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_topcity)
    UNION ALL
    SELECT 'mart_avgbasket', (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM mart_avgbasket)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_avgbasket)
    UNION ALL
    SELECT 'mart_delivery_delay',
           (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM mart_delivery_delay)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_delivery_delay)
    UNION ALL
    SELECT 'mart_customer_rfm',
           (SELECT list([column_name, column_type]) FROM (DESCRIBE FROM mart_customer_rfm)),
           [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_customer_rfm)
)
SELECT mart, layout[place][1] AS column_name, place::INTEGER AS column_no,
       CASE layout[place][2] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(layout[place][2]) END AS data_type,
       counts[1] AS row_count, counts[1] - counts[place + 1] AS null_count
FROM (SELECT *, generate_subscripts(layout, 1) AS place FROM profiles)
