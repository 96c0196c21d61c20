-- Uses: categorised_lines, order_facts
WITH lines AS (
    SELECT category, annee_de_commande AS sold_in, total_item_amount AS amount
    FROM categorised_lines JOIN order_facts USING (order_id)
), years AS (
    SELECT unnest(generate_series(min(sold_in) + 1, max(sold_in)))::INTEGER AS year FROM lines
), compared AS (
    SELECT category, year,
           ifnull(sum(amount) FILTER (sold_in < year), 0) AS previous_revenue,
           ifnull(sum(amount) FILTER (sold_in = year), 0) AS revenue,
           count(*) FILTER (sold_in < year) AS previous_units, count(*) FILTER (sold_in = year) AS units
    FROM years JOIN lines ON year - sold_in IN (0, 1) GROUP BY category, year
)
SELECT category, year, previous_revenue, revenue,
       if(previous_units = 0, revenue, (units - previous_units) * (previous_revenue / previous_units)) AS volume_effect,
       revenue - previous_revenue - volume_effect AS price_effect
FROM compared
