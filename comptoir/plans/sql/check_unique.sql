-- Uses: mart_customer_metrics
SELECT customer_id AS unique_field, count(customer_id) AS n_records
FROM mart_customer_metrics GROUP BY ALL HAVING n_records >= 2
