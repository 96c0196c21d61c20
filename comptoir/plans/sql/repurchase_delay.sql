-- Uses: calendar_orders
WITH returns AS (
    SELECT min(month) AS cohort_month, min(jour - first_day) FILTER (jour > first_day) AS days
    FROM (SELECT *, min(jour) OVER (PARTITION BY customer_id) AS first_day FROM calendar_orders)
    WHERE customer_id IS NOT NULL AND jour IS NOT NULL GROUP BY customer_id
)
SELECT cohort_month, count(*) AS customers, count(days) AS returned_customers, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM returns GROUP BY ALL
