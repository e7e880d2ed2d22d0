WITH employed AS (
    SELECT DISTINCT employee_no,
           unnest(generate_series(greatest(hire_date, DATE '2019-12-31'),
                                  least(leave_date, DATE '2025-10-01'), INTERVAL 1 DAY))::DATE AS day
    FROM employments WHERE employee_no IS NOT NULL
),
edges AS (
    SELECT *, lag(day) OVER stay IS DISTINCT FROM day - 1 AS joins,
           lead(day) OVER stay IS DISTINCT FROM day + 1 AS leaves
    FROM employed WINDOW stay AS (PARTITION BY employee_no ORDER BY day)
)
SELECT month_start, count(DISTINCT employee_no) AS employed_any_day,
       count(DISTINCT employee_no) FILTER (day = month_end) AS employed_last_day,
       count(DISTINCT employee_no) FILTER (joins) AS joiners,
       count(DISTINCT employee_no) FILTER (leaves) AS leavers
FROM months LEFT JOIN edges ON date_trunc('month', day) = month_start
WHERE month_start <= DATE '2025-09-15' GROUP BY ALL
