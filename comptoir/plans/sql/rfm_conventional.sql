-- RFM over the order facts, 5 being best.
-- Uses: order_facts, segment_labels
WITH scored AS (
    SELECT customer_id, DATE '2025-01-01' - max(ordered_at)::DATE AS recency, count(*) AS frequency,
           sum(payment) AS monetary,
           6 - ntile(5) OVER (ORDER BY recency, customer_id) AS r_score,
           6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS f_score,
           6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS m_score
    FROM order_facts WHERE customer_id IS NOT NULL GROUP BY customer_id
)
FROM scored JOIN segment_labels USING (r_score, f_score, m_score)
