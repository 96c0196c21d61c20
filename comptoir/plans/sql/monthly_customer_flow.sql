-- Uses: active_months
WITH months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM active_months
), lapses AS (
    SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS missed FROM active_months
    EXCEPT SELECT customer_id, month FROM active_months
)
SELECT month, count(customer_id) AS active_customers, count(*) FILTER (month = cohort_month) AS new_customers,
       count(*) FILTER (date_diff('month', previous_month, month) = 1) AS retained_customers,
       count(*) FILTER (date_diff('month', previous_month, month) > 1) AS reactivated_customers,
       (SELECT count(*) FROM lapses WHERE missed = month) AS lapsed_customers
FROM months LEFT JOIN active_months USING (month) GROUP BY month
