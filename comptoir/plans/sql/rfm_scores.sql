-- Quintiles with ties broken by customer id. Nulls sort last in both directions.
-- Uses: rfm_metrics
SELECT *, ntile(5) OVER latest AS r_score, ntile(5) OVER busiest AS f_score, ntile(5) OVER richest AS m_score
FROM rfm_metrics
WINDOW latest AS (ORDER BY recency, customer_id),
       busiest AS (ORDER BY frequency DESC, customer_id),
       richest AS (ORDER BY monetary DESC, customer_id)
