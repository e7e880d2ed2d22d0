WITH sums AS (
    SELECT cost_centre_sk, year, sum(actual)::DOUBLE AS a, sum(budget_t0)::DOUBLE AS b,
           count(*) FILTER (scenario = 'Utfall') AS n
    FROM actuals_and_budget WHERE is_result AND year IS NOT NULL GROUP BY ALL
),
measured AS (
    SELECT cost_centre_sk, year,
           unnest(['Actual', 'Budget', 'Budget share %', 'Actual/posting', 'Förbrukningsgrad'])
               AS measure_name,
           unnest([a, b, b / nullif(a, 0), a / nullif(n, 0), a / nullif(b, 0)]) AS in_units
    FROM sums
)
SELECT *, in_units / if(measure_name IN ('Actual', 'Budget'), 1e3, 1) AS in_thousands,
       in_units / if(measure_name IN ('Actual', 'Budget'), 1e6, 1) AS in_millions
FROM measured
