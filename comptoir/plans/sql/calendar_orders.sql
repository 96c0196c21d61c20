-- The order facts with the day and the month of each purchase.
-- Uses: order_facts
SELECT *, ordered_at::DATE AS jour, date_trunc('month', ordered_at)::DATE AS month FROM order_facts
