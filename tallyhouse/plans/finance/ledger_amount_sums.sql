SELECT account_sk, year, count(*) AS row_count, sum(actual) AS actual, sum(amount_t0) AS amount_t0,
       sum(amount_t1) AS amount_t1, sum(amount_t2) AS amount_t2,
       sum(amount_proj_orig) AS amount_proj_orig, sum(amount_proj_current) AS amount_proj_current,
       sum(budget_t0) AS budget_t0, sum(budget_t1) AS budget_t1, sum(budget_t2) AS budget_t2,
       sum(opening_balance) AS opening_balance, sum(match_dw) AS match_dw,
       sum(match_erp) AS match_erp, sum(amount_orig) AS amount_orig
FROM stacked LEFT JOIN calendar USING (time_sk) GROUP BY ALL
