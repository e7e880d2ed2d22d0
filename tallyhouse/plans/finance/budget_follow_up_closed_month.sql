SELECT cost_centre_sk, m.month_start, sum(actual) FILTER (calendar_date <= month_end) AS ytd_actual,
       sum(budget_t0) FILTER (calendar_date <= month_end) AS ytd_budget,
       sum(actual) AS full_year_actual, sum(budget_t0) AS full_year_budget,
       list_sum([full_year_budget, -ytd_actual]) AS remaining,
       ytd_actual / nullif(full_year_budget, 0) AS used_share
FROM actuals_and_budget JOIN months m USING (year)
WHERE is_result AND m.month_start <= DATE '2025-08-01'
GROUP BY cost_centre_sk, m.month_start
