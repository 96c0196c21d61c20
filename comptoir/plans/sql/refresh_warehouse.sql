-- Uses: register_views, materialize_marts, quality_report
SELECT model, kind, row_count, count(failures) AS checks, count(*) FILTER (failures > 0) AS failed_checks,
       CASE WHEN kind = 'table' THEN row_count END AS exported_rows
FROM (
    SELECT view_name AS model, 'view' AS kind, row_count FROM register_views
    UNION ALL SELECT mart, 'table', row_count FROM materialize_marts
)
LEFT JOIN quality_report USING (model) GROUP BY model, kind, row_count
