SELECT cost_centre_sk, year, sum(actual) FILTER (month_no <= 4) AS actual_1,
       sum(actual) FILTER (month_no BETWEEN 5 AND 8) AS actual_2,
       sum(actual) FILTER (month_no >= 9) AS actual_3,
       sum(budget_t0) FILTER (month_no <= 4) AS budget_1,
       sum(budget_t0) FILTER (month_no BETWEEN 5 AND 8) AS budget_2,
       sum(budget_t0) FILTER (month_no >= 9) AS budget_3
FROM (SELECT *, month(month_start) AS month_no FROM actuals_and_budget WHERE year IS NOT NULL)
GROUP BY ALL
