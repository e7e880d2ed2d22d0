WITH cells AS (
    SELECT year, grouping(level1_id) = 1 AS is_total, level1_id, sum(actual) AS a,
           sum(budget_t0) AS b, count(*) FILTER (scenario = 'Utfall') AS n
    FROM (SELECT *, account.level1_id FROM actuals_and_budget WHERE is_result AND year IS NOT NULL)
    GROUP BY year, ROLLUP (level1_id)
),
measured AS (
    SELECT now.year, now.is_total, now.level1_id,
           unnest(['Actual', 'Fg år-1', 'Diff year', 'Actual-Budget', 'Actual/posting']) AS measure_name,
           unnest([now.a, earlier.a, list_sum([now.a, -earlier.a]), list_sum([now.a, -now.b]),
                   now.a / now.n]) AS signed_value
    FROM cells now
    LEFT JOIN cells earlier ON earlier.year = now.year - 1 AND earlier.is_total = now.is_total
                           AND earlier.level1_id IS NOT DISTINCT FROM now.level1_id
)
SELECT *, if(measure_name IN ('Actual', 'Fg år-1'), abs(signed_value), signed_value) AS shown_value
FROM measured
