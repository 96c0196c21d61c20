-- Uses: stg_payments
SELECT typepaiement, count(*) AS payments, sum(payment) AS amount, count(*) / sum(count(*)) OVER () AS payment_share,
       sum(payment) / nullif(sum(sum(payment)) OVER (), 0) AS amount_share
FROM stg_payments GROUP BY typepaiement
