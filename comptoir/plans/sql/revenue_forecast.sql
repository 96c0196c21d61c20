-- Every state's series is filled with zeros and fitted on its own.
-- Uses: calendar_orders, monthly_series
WITH earned AS (
    SELECT etat, month, sum(payment) AS amount FROM calendar_orders WHERE month IS NOT NULL GROUP BY ALL
), series AS (
    SELECT etat, max(monthly_series.month) OVER () AS last_month,
           date_diff('month', last_month, monthly_series.month) AS x,
           sum(if(earned.month = monthly_series.month, amount, 0)) AS y
    FROM earned, monthly_series GROUP BY etat, monthly_series.month
)
SELECT etat, step::INTEGER AS step, (last_month + to_months(step::INTEGER))::DATE AS month,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, x) + regr_slope(y, x) * step END AS forecast
FROM series, range(1, 4) AS steps(step) GROUP BY etat, steps.step, last_month
