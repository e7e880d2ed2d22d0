WITH audiences AS (SELECT *, unnest([1, 5, 11, 15, 20, 25]) AS cutoff_day FROM months),
results AS (SELECT month_start, sum(actual) AS result_actual FROM actuals WHERE is_result GROUP BY ALL)
SELECT cutoff_day, month_start,
       month_start = if(cutoff_day <= 15, DATE '2025-08-01', DATE '2025-07-01') AS is_default_month,
       year = 2025 AS is_default_year,
       if(is_default_month, 'Last closed month', monthname(month_start)) AS month_label,
       if(is_default_year, 'Year of last closed month', year::VARCHAR) AS year_label, result_actual
FROM audiences LEFT JOIN results USING (month_start)
