-- Uses: order_facts, state_names
SELECT etat, ifnull(full_name, etat) AS state_name, sum(payment) AS revenue, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(payment) / nullif(sum(sum(payment)) OVER (), 0) AS revenue_share
FROM order_facts LEFT JOIN state_names USING (etat) GROUP BY 1, 2
