-- Uses: categorised_lines
SELECT row_number() OVER (ORDER BY sum(total_item_amount) DESC, category)::INTEGER AS rank, category,
       sum(total_item_amount) AS revenue, count(*) AS units, count(DISTINCT order_id) AS orders
FROM categorised_lines GROUP BY category QUALIFY rank <= 10
