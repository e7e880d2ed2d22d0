WITH daily AS (
    SELECT account.level2_id, calendar_date, month_start, sum(actual) AS amount
    FROM actuals WHERE year IS NOT NULL GROUP BY ALL
),
weeks AS (
    SELECT calendar_date AS week_end,
           CASE WHEN calendar_date = last_day(calendar_date) THEN month_start - INTERVAL 11 MONTH
                ELSE calendar_date - INTERVAL 1 YEAR + INTERVAL 1 DAY END AS since
    FROM calendar WHERE isodow(calendar_date) = 7 OR calendar_date = DATE '2026-12-31'
),
seen_from AS (
    SELECT *, calendar_date BETWEEN since AND week_end AND since <= DATE '2025-08-31'
                  AND amount IS NOT NULL AS trails
    FROM daily, weeks
)
SELECT level2_id, week_end, sum(amount) FILTER (trails) AS ltm,
       ltm / count(DISTINCT month_start) FILTER (trails) AS ltm_avg,
       avg(amount) FILTER (trails) AS r12
FROM seen_from GROUP BY level2_id, week_end
