-- Uses: calendar_orders, active_months, cohort_retention
SELECT cohort_month, months_since, revenue, cohort_size,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS value_per_customer
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, sum(payment) AS revenue
    FROM calendar_orders JOIN active_months USING (customer_id, month) GROUP BY ALL
)
JOIN cohort_retention USING (cohort_month, months_since)
