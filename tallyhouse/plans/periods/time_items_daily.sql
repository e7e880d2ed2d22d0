WITH daily AS (
    SELECT segment_sk, calendar_date AS day, sum(actual) AS amount FROM dated_postings GROUP BY ALL
),
cells AS (
    SELECT *, calendar_date - INTERVAL 1 MONTH AS month_ago, calendar_date - INTERVAL 1 YEAR AS year_ago,
           CASE WHEN calendar_date = last_day(calendar_date) THEN last_day(year_ago)
                ELSE year_ago END AS year_ago_through
    FROM calendar
)
SELECT segment_sk, calendar_date, sum(amount) FILTER (day = calendar_date) AS day_value,
       sum(amount) FILTER (day BETWEEN month_start AND calendar_date
                           AND calendar_date <= DATE '2025-09-15') AS mtd,
       sum(amount) FILTER (year(day) = year AND day <= calendar_date) AS ytd,
       sum(amount) FILTER (day = month_ago) AS prev_month,
       sum(amount) FILTER (day = year_ago) AS prev_year,
       sum(amount) FILTER (year(day) = year - 1 AND day <= year_ago_through) AS prev_ytd
FROM daily, cells GROUP BY ALL
