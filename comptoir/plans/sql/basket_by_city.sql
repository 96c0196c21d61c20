-- Uses: order_facts
SELECT etat, city_etat, count(*) AS orders, avg(payment) AS aov FROM order_facts GROUP BY ALL
