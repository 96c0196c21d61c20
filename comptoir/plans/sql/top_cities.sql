-- Uses: order_facts
SELECT row_number() OVER (ORDER BY sum(payment) DESC, city_etat)::INTEGER AS rank, city_etat,
       sum(payment) AS revenue, count(*) AS orders
FROM order_facts WHERE city_etat IS NOT NULL GROUP BY city_etat QUALIFY rank <= 10
