-- Uses: categorised_lines
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY sum(total_item_amount) DESC, product_id)::INTEGER AS rank,
       product_id, sum(total_item_amount) AS revenue, count(*) AS units
FROM categorised_lines WHERE product_id IS NOT NULL GROUP BY category, product_id QUALIFY rank <= 3
