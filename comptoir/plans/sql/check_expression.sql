-- Uses: stg_payments
FROM stg_payments WHERE payment < 0
