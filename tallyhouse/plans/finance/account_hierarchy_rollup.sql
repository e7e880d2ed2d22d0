SELECT year,
       (5 - bit_count(grouping(level1_id, level2_id, level3_id, level4_id, level5_id)))::INT AS depth,
       level1_id, level2_id, level3_id, level4_id, level5_id, count(*) AS row_count,
       sum(actual) AS actual, sum(budget_t0) AS budget_t0
FROM (SELECT year, actual, budget_t0, account.* FROM actuals_and_budget)
GROUP BY year, ROLLUP (level1_id, level2_id, level3_id, level4_id, level5_id)
