-- Uses: mart_daily_revenue
SELECT year(jour)::INTEGER AS annee, month(jour)::INTEGER AS mois, sum(ca) AS ca FROM mart_daily_revenue GROUP BY ALL
