-- Recency, frequency and spend over the rows of the sales fact.
-- Uses: int_sales
SELECT customer_id, DATE '2025-01-01' - max(ordered_at)::DATE AS recency, count(*) AS frequency,
       sum(payment) AS monetary
FROM int_sales GROUP BY ALL
