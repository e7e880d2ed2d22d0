SELECT cost_centre_sk, month_start, count(*) AS row_count, sum(actual) AS actual,
       max(created) AS latest_import
FROM actuals WHERE line_row < 7 GROUP BY ALL
