-- Uses: int_sales
FROM int_sales SELECT DISTINCT etat, city_etat, payment
