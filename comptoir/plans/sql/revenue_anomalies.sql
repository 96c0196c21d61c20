-- Uses: calendar_orders
WITH daily AS (
    SELECT jour, sum(payment) AS revenue FROM calendar_orders WHERE jour < '2025-01-01' GROUP BY jour
), days AS (
    SELECT unnest(generate_series(min(jour), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS jour FROM daily
), compared AS (
    SELECT days.jour, earlier.revenue::DOUBLE AS earlier
    FROM days JOIN daily AS earlier
        ON earlier.revenue > 0 AND earlier.jour < days.jour AND dayofweek(earlier.jour) = dayofweek(days.jour)
    QUALIFY row_number() OVER (PARTITION BY days.jour ORDER BY earlier.jour DESC) <= 8
), usual AS (
    SELECT jour, median(earlier) AS usual_revenue FROM compared GROUP BY jour HAVING count(*) >= 2
)
SELECT jour, ifnull(daily.revenue, 0)::DECIMAL(38, 2) AS revenue, usual_revenue,
       (ifnull(daily.revenue, 0) - usual_revenue)
           / greatest(1.25 * avg(abs(earlier - usual_revenue)), 0.1 * usual_revenue) AS deviations,
       ifnull(daily.revenue, 0) = 0 AS is_outage
FROM usual JOIN compared USING (jour) LEFT JOIN daily USING (jour)
GROUP BY jour, daily.revenue, usual_revenue HAVING is_outage OR (count(*) = 8 AND abs(deviations) > 4)
