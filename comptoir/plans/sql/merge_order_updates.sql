FROM raw_orders ANTI JOIN raw_order_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, updated_at, is_deleted) FROM raw_order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1 AND NOT is_deleted
