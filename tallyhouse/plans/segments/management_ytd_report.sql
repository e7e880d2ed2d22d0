WITH booked AS (
    SELECT account.level1_id, year, month_start, actual
    FROM actuals WHERE in_management AND year IS NOT NULL
),
report_rows AS (
    SELECT DISTINCT false AS is_total, level1_id FROM booked UNION ALL SELECT true, NULL
)
SELECT m.month_start, is_total, r.level1_id, abs(sum(actual))::DOUBLE / 1000 AS ytd_thousands
FROM report_rows r
JOIN months m ON month(m.month_start) IN (4, 8, 12)
LEFT JOIN booked b ON b.year = m.year AND b.month_start <= m.month_start
                  AND (is_total OR b.level1_id IS NOT DISTINCT FROM r.level1_id)
GROUP BY ALL
