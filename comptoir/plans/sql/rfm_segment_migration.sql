-- Uses: order_facts, segment_labels
WITH scored AS (
    SELECT moment, customer_id,
           6 - ntile(5) OVER (PARTITION BY moment ORDER BY max(ordered_at)::DATE DESC, customer_id) AS r_score,
           6 - ntile(5) OVER (PARTITION BY moment ORDER BY count(*) DESC, customer_id) AS f_score,
           6 - ntile(5) OVER (PARTITION BY moment ORDER BY sum(payment) DESC, customer_id) AS m_score
    FROM order_facts, (VALUES ('start', DATE '2024-07-01'), ('end', DATE '2025-01-01')) AS moments(moment, cutoff)
    WHERE customer_id IS NOT NULL AND ordered_at < cutoff
    GROUP BY moment, customer_id
), moves AS (
    SELECT ifnull(max(segment) FILTER (moment = 'start'), 'new') AS from_segment,
           max(segment) FILTER (moment = 'end') AS to_segment
    FROM scored JOIN segment_labels USING (r_score, f_score, m_score) GROUP BY customer_id
)
SELECT from_segment, to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
FROM moves GROUP BY from_segment, to_segment
