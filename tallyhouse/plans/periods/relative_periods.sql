SELECT calendar_date, (calendar_date - DATE '2025-09-15')::INT AS rel_day,
       floor(rel_day / 7)::INT AS rel_week,
       (year(calendar_date) * 12 + month(calendar_date) - (2025 * 12 + 9))::INT AS rel_month,
       (year(calendar_date) * 4 + quarter(calendar_date) - (2025 * 4 + 3))::INT AS rel_quarter,
       (year(calendar_date) - 2025)::INT AS rel_year, rel_day > 0 AS is_future,
       rel_month = 0 AS is_current_month, rel_year = 0 AS is_current_year, count(*) AS posting_rows,
       sum(actual) FILTER (actual > 0) AS debit
FROM dated_postings GROUP BY calendar_date
