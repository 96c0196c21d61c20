-- Uses: calendar_orders
WITH days AS (
    SELECT unnest(generate_series(min(jour), max(jour), INTERVAL 1 DAY))::DATE AS today FROM calendar_orders
), spans AS (
    SELECT today, ifnull(sum(payment) FILTER (jour = today), 0) AS revenue, ifnull(sum(payment), 0) AS revenue_30d,
           count(order_id) AS orders_30d, count(DISTINCT customer_id) AS customers_30d
    FROM days LEFT JOIN calendar_orders ON jour BETWEEN today - 29 AND today GROUP BY today
)
SELECT today AS jour, revenue, sum(revenue) OVER (PARTITION BY year(today) ORDER BY today) AS revenue_ytd,
       revenue_30d, orders_30d, customers_30d
FROM spans
