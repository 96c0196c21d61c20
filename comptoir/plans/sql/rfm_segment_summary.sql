-- Uses: mart_customer_rfm, rfm_conventional
SELECT scoring, segment, count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY scoring) AS customer_share,
       sum(monetary) AS monetary, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency
FROM (SELECT 'mart' AS scoring, * FROM mart_customer_rfm UNION ALL SELECT 'conventional', * FROM rfm_conventional)
GROUP BY scoring, segment
