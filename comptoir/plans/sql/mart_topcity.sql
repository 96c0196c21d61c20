-- Uses: int_sales
FROM int_sales SELECT order_id, city, etat, city_etat, payment
