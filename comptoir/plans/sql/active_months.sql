-- Every month in which a customer ordered, with their first and their previous such month.
-- Uses: calendar_orders
SELECT customer_id, month, min(month) OVER history AS cohort_month, lag(month) OVER history AS previous_month
FROM calendar_orders WHERE customer_id IS NOT NULL AND month IS NOT NULL GROUP BY customer_id, month
WINDOW history AS (PARTITION BY customer_id ORDER BY month)
