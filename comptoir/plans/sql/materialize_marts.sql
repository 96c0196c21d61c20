-- Uses: mart_general, mart_ca, mart_10category_winners, mart_customer_metrics, mart_topcity
-- Uses: mart_avgbasket, mart_delivery_delay, mart_customer_rfm
SELECT mart, row_count, ifnull(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'mart_general' AS mart, count(*) AS row_count, sum(payment) AS total FROM mart_general
    UNION ALL SELECT 'mart_ca', count(*), sum(payment) FROM mart_ca
    UNION ALL SELECT 'mart_10category_winners', count(*), sum(total_item_amount) FROM mart_10category_winners
    UNION ALL SELECT 'mart_customer_metrics', count(*), sum(payment) FROM mart_customer_metrics
    UNION ALL SELECT 'mart_topcity', count(*), sum(payment) FROM mart_topcity
    UNION ALL SELECT 'mart_avgbasket', count(*), sum(payment) FROM mart_avgbasket
    UNION ALL SELECT 'mart_delivery_delay', count(*), sum(delai_livraison)::BIGINT FROM mart_delivery_delay
    UNION ALL SELECT 'mart_customer_rfm', count(*), sum(monetary) FROM mart_customer_rfm
)
