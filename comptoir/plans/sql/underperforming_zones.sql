-- Uses: order_facts
SELECT etat, sum(payment) AS revenue, avg(delai_livraison) AS mean_days,
       sum(payment) * count(*) OVER () < sum(sum(payment)) OVER () AS low_revenue,
       ifnull(mean_days > sum(sum(delai_livraison)) OVER () / sum(count(delai_livraison)) OVER (), false)
           AS slow_delivery
FROM order_facts WHERE etat IS NOT NULL GROUP BY etat QUALIFY low_revenue OR slow_delivery
