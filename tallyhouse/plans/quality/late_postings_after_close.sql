WITH timed AS (
    SELECT *, (month_start + INTERVAL 1 MONTH)::DATE + 10 AS closed_on,
           coalesce(created >= closed_on, false) AS is_late
    FROM actuals WHERE year IS NOT NULL
)
SELECT company_sk, month_start, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows,
       sum(actual) FILTER (is_result AND NOT is_late) AS result_at_close,
       sum(actual) FILTER (is_result AND is_late) AS late_result,
       (max(created::DATE - closed_on) FILTER (is_late))::INT AS max_days_late
FROM timed GROUP BY ALL
