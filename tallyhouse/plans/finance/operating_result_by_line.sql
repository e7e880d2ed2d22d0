WITH booked AS (
    SELECT line.row_index, line.name AS line_name, year, month_start, sum(actual) AS amount
    FROM actuals WHERE line_row < 7 AND year IS NOT NULL GROUP BY ALL
)
SELECT m.month_start, row_index, line_name,
       sum(amount) FILTER (b.month_start = m.month_start) / 1000 AS month_thousands,
       sum(amount) FILTER (b.year = m.year AND b.month_start <= m.month_start) / 1000
           AS ytd_thousands
FROM booked b, months m GROUP BY ALL
