-- Uses: stg_order_items
WITH sold AS (
    SELECT product_id, sum(total_item_amount) AS revenue FROM stg_order_items WHERE product_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS rank, sum(revenue) OVER best AS through, sum(revenue) OVER () AS everything
    FROM sold WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, rank, CASE WHEN everything > 0 THEN through / everything END AS cumulative_share,
       CASE WHEN everything > 0 THEN
           CASE WHEN through - ifnull(revenue, 0) < 0.8 * everything THEN 'A'
                WHEN through - ifnull(revenue, 0) < 0.95 * everything THEN 'B' ELSE 'C' END
       END AS abc_class
FROM ranked
