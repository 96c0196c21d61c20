-- Uses: int_sales
FROM int_sales SELECT customer_id, order_id, ordered_at, payment
