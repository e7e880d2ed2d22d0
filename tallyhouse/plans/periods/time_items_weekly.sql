WITH daily AS (
    SELECT company_sk, calendar_date AS day, sum(actual) FILTER (actual > 0) AS amount
    FROM actuals WHERE is_result AND year IS NOT NULL GROUP BY ALL
),
weeks AS (
    SELECT date_trunc('week', calendar_date)::DATE AS week_start, min(calendar_date) AS lo,
           max(calendar_date) AS hi,
           if(hi = last_day(hi), last_day(hi - INTERVAL 1 MONTH), hi - INTERVAL 1 MONTH) AS hi_month,
           if(hi = last_day(hi), last_day(hi - INTERVAL 1 YEAR), hi - INTERVAL 1 YEAR) AS hi_year
    FROM calendar GROUP BY week_start
)
SELECT company_sk, week_start, sum(amount) FILTER (day BETWEEN lo AND hi) AS week_value,
       sum(amount) FILTER (day BETWEEN lo - INTERVAL 1 MONTH AND hi_month) AS prev_month,
       sum(amount) FILTER (day BETWEEN lo - INTERVAL 1 YEAR AND hi_year) AS prev_year,
       (week_value - prev_year) / prev_year AS yoy_pct,
       sum(amount) FILTER (year(day) = year(hi) AND day <= hi) AS ytd,
       sum(amount) FILTER (year(day) = year(hi_year) AND day <= hi_year) AS prev_ytd
FROM daily, weeks GROUP BY company_sk, week_start
