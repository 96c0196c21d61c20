-- Uses: int_delivery
FROM int_delivery
