WITH daily AS (
    SELECT account_sk, calendar_date AS day, sum(actual) AS booked, sum(budget_t0) AS budget,
           sum(budget_t2) AS forecast
    FROM actuals_and_budget WHERE is_result AND year IS NOT NULL GROUP BY ALL
),
periods AS (
    SELECT grain, min(calendar_date) AS first_day, max(calendar_date) AS final_day,
           final_day = last_day(final_day) AS ends_month,
           final_day - INTERVAL 1 MONTH AS month_back, final_day - INTERVAL 12 MONTH AS year_back
    FROM calendar, (VALUES ('week'), ('quarter'), ('year')) AS grains(grain)
    WHERE calendar_date <= DATE '2025-08-31' GROUP BY grain, date_trunc(grain, calendar_date)
)
SELECT account_sk, grain, first_day, final_day AS last_day,
       sum(booked) FILTER (day BETWEEN first_day AND final_day) AS actual,
       sum(booked) FILTER (day BETWEEN first_day - INTERVAL 1 MONTH
                           AND if(ends_month, last_day(month_back), month_back)) AS prev_month,
       sum(booked) FILTER (day BETWEEN first_day - INTERVAL 12 MONTH
                           AND if(ends_month, last_day(year_back), year_back)) AS prev_year,
       sum(booked) FILTER (year(day) = year(final_day) AND day <= final_day) AS ytd_actual,
       sum(budget) FILTER (year(day) = year(final_day)) AS full_year_budget,
       sum(forecast) FILTER (year(day) = year(final_day)) AS full_year_forecast
FROM daily, periods GROUP BY account_sk, grain, first_day, final_day
