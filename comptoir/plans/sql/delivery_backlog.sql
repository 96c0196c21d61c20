-- Every order is listed once for each day on which it is open.
-- Uses: calendar_orders
WITH spells AS (
    SELECT etat, jour AS opens, least(delivered_at::DATE - 1, max(jour) OVER ()) AS last_open
    FROM calendar_orders WHERE jour IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
)
SELECT opens + age::INTEGER AS jour, etat, count(*) AS open_orders, avg(age) AS mean_age_days
FROM (SELECT etat, opens, unnest(generate_series(0, last_open - opens)) AS age FROM spells) GROUP BY ALL
