-- Uses: int_sales
FROM int_sales SELECT order_id, product_id, category, total_item_amount
