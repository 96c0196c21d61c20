-- Uses: int_sales
FROM int_sales
