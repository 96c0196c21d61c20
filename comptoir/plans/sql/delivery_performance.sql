-- Uses: order_facts
SELECT etat, count(*) AS orders, count(delai_livraison) AS delivered_orders, avg(delai_livraison) AS mean_days,
       quantile_cont(delai_livraison, 0.5) AS median_days, quantile_cont(delai_livraison, 0.9) AS p90_days
FROM order_facts GROUP BY ALL
