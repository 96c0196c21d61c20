-- Every payment in cents. Going through text rounds a double as it is written.
SELECT order_id, payment_type AS typepaiement,
       TRY_CAST(CAST(ifnull(payment_value, 0) AS VARCHAR) AS DECIMAL(10, 2)) AS payment
FROM raw_payments
