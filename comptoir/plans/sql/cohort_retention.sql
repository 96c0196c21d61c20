-- Uses: active_months
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, count(*) AS active_customers,
       cohort_size, count(*) / cohort_size AS retention_rate
FROM active_months
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM active_months GROUP BY ALL)
    USING (cohort_month)
GROUP BY 1, 2, 4
