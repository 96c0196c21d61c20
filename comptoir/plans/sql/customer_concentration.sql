-- Uses: customer_value
SELECT spend_group, count(*) AS customers, min(ca_total) AS least_spend, sum(ca_total) AS revenue,
       sum(ca_total) / nullif(sum(sum(ca_total)) OVER (), 0) AS revenue_share
FROM (SELECT ca_total, ntile(10) OVER (ORDER BY ca_total DESC, customer_id) AS spend_group FROM customer_value)
GROUP BY spend_group
