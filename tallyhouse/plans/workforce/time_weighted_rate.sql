WITH covered AS (
    SELECT employee_no, month_start, calendar_date,
           max(coalesce(employment_rate, 0))::DECIMAL(5, 2) AS rate
    FROM work_schedules
    JOIN employments USING (employee_no)
    JOIN calendar ON calendar_date BETWEEN greatest(valid_from, hire_date)
                                       AND least(valid_to, leave_date, DATE '2025-09-30')
    WHERE valid_from IS NOT NULL
    GROUP BY ALL
)
SELECT employee_no, month_start, count(*)::INT AS covered_days, max(rate) AS max_rate,
       sum(rate) / 100 / day(last_day(month_start)) AS weighted_fte
FROM covered GROUP BY employee_no, month_start
