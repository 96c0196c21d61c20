-- Uses: monthly_series
SELECT month(month)::INTEGER AS month_of_year, count(*) AS months, avg(revenue) AS mean_revenue,
       mean_revenue / (SELECT nullif(avg(revenue), 0) FROM monthly_series) AS seasonal_index
FROM monthly_series GROUP BY 1
