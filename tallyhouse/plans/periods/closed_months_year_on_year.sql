SELECT line.name AS line_name, shown::INT AS year,
       sum(actual) FILTER (a.year = shown AND calendar_date <= DATE '2025-08-31') AS closed_actual,
       sum(actual) FILTER (a.year = shown - 1 AND calendar_date <= DATE '2024-08-31') AS prev_year,
       CASE WHEN closed_actual > 0 AND prev_year > 0 THEN closed_actual - prev_year END AS yoy_diff,
       yoy_diff / prev_year AS yoy_pct
FROM (SELECT *, unnest(range(2020, 2026)) AS shown FROM actuals) a
WHERE is_result AND a.year IS NOT NULL GROUP BY 1, 2
