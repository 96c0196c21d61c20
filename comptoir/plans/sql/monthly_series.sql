-- Revenue of every calendar month from the first order to the last, empty months being 0.
-- Uses: monthly_kpis
SELECT month, ifnull(revenue, 0) AS revenue
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM monthly_kpis)
LEFT JOIN monthly_kpis USING (month)
