WITH events AS (
    SELECT DISTINCT order_id, updated_at, update_id,
           if(is_deleted, 'deleted', ifnull(order_status, 'unknown')) AS status
    FROM raw_order_updates
), changes AS (
    FROM events QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, update_id)
)
SELECT order_id, row_number() OVER history AS version, status AS order_status, updated_at AS valid_from,
       lead(updated_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY order_id ORDER BY updated_at, update_id)
