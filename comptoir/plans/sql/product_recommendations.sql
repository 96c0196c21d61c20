-- Uses: products_bought_together
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY orders_both DESC, recommended_id)::INTEGER AS rank,
       recommended_id, orders_both, orders_both / own_orders AS confidence, lift
FROM (
    SELECT product_a, product_b, orders_a, orders_both, lift FROM products_bought_together
    UNION ALL SELECT product_b, product_a, orders_b, orders_both, lift FROM products_bought_together
) AS both_ways(product_id, recommended_id, own_orders, orders_both, lift)
WHERE lift > 1 QUALIFY rank <= 3
