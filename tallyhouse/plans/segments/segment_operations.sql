SELECT cost_centre_sk, month_start,
       count(*) AS row_count, sum(actual) AS actual, sum(budget_t0) AS budget_t0
FROM actuals_and_budget WHERE in_operations GROUP BY ALL
