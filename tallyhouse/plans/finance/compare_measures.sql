WITH sums AS (
    SELECT cost_centre_sk, year, sum(actual) AS actual, sum(budget_t0) AS t0, sum(budget_t1) AS t1,
           sum(budget_t2) AS t2
    FROM actuals_and_budget WHERE is_result AND year IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT cost_centre_sk, year, unnest(['actual', 'actual', 'actual', 'budget_t2']) AS measure_a,
           unnest(['budget_t0', 'budget_t1', 'budget_t2', 'budget_t0']) AS measure_b,
           unnest([actual, actual, actual, t2]) AS value_a, unnest([t0, t1, t2, t0]) AS value_b
    FROM sums
)
SELECT *, list_sum([value_a, -value_b]) AS difference,
       difference / nullif(value_b, 0) AS difference_share
FROM pairs
