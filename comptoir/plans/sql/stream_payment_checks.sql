-- Uses: stg_payments
SELECT unnest(['not_null', 'not_null', 'not_null', 'expression']) AS check_name,
       unnest(['order_id', 'payment', 'typepaiement', 'payment']) AS target,
       rows_seen, unnest(counts) AS failures, unnest(counts) > 0 AS should_error
FROM (
    SELECT count(*) AS rows_seen,
           [count(*) - count(order_id), count(*) - count(payment), count(*) - count(typepaiement),
            count(*) FILTER (payment < 0)] AS counts
    FROM stg_payments
)
