SELECT flat_code, count(*) AS row_count, min(calendar_date) AS first_posted,
       max(calendar_date) AS last_posted, sum(actual) FILTER (in_lth) AS upkeep_actual,
       max(calendar_date) FILTER (in_lth) AS last_upkeep
FROM actuals WHERE flat_code IS NOT NULL GROUP BY ALL
