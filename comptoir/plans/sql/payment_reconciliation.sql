-- Uses: order_facts
SELECT order_id, order_status, item_amount, payment, payment - item_amount AS difference,
       CASE WHEN item_count = 0 THEN 'no_items' WHEN payment_count = 0 THEN 'no_payment'
            WHEN payment < item_amount THEN 'underpaid' ELSE 'overpaid' END AS verdict
FROM order_facts WHERE payment <> item_amount
