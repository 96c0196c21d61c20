-- Uses: stg_orders
SELECT order_status AS value_field, count(*) AS n_records
FROM stg_orders
WHERE NOT list_contains(
    ['delivered', 'shipped', 'canceled', 'processing', 'approved', 'invoiced', 'unavailable', 'unknown'], order_status
)
GROUP BY ALL
