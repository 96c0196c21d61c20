-- Uses: kpi_overview, monthly_kpis, mom_growth, seasonality
-- Uses: rolling_kpis, revenue_cube, revenue_by_state, top_cities
-- Uses: basket_by_city, underperforming_zones, delivery_performance, on_time_delivery
-- Uses: customer_value, cohort_retention, rfm_conventional, payment_reconciliation
SELECT 'kpi_overview' AS report, count(*) AS row_count FROM kpi_overview
UNION ALL SELECT 'monthly_kpis', count(*) FROM monthly_kpis
UNION ALL SELECT 'mom_growth', count(*) FROM mom_growth
UNION ALL SELECT 'seasonality', count(*) FROM seasonality
UNION ALL SELECT 'rolling_kpis', count(*) FROM rolling_kpis
UNION ALL SELECT 'revenue_cube', count(*) FROM revenue_cube
UNION ALL SELECT 'revenue_by_state', count(*) FROM revenue_by_state
UNION ALL SELECT 'top_cities', count(*) FROM top_cities
UNION ALL SELECT 'basket_by_city', count(*) FROM basket_by_city
UNION ALL SELECT 'underperforming_zones', count(*) FROM underperforming_zones
UNION ALL SELECT 'delivery_performance', count(*) FROM delivery_performance
UNION ALL SELECT 'on_time_delivery', count(*) FROM on_time_delivery
UNION ALL SELECT 'customer_value', count(*) FROM customer_value
UNION ALL SELECT 'cohort_retention', count(*) FROM cohort_retention
UNION ALL SELECT 'rfm_conventional', count(*) FROM rfm_conventional
UNION ALL SELECT 'payment_reconciliation', count(*) FROM payment_reconciliation
