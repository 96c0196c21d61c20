-- Uses: monthly_series
SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS previous_revenue,
       (revenue - previous_revenue) / nullif(previous_revenue, 0) AS growth
FROM monthly_series
