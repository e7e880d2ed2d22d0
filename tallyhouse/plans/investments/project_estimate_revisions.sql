WITH sums AS (
    SELECT project_sk, project.project_no, sum(actual) AS spent, sum(amount_t0) AS t0,
           sum(amount_t1) AS t1, sum(amount_t2) AS t2, sum(amount_proj_orig) AS original,
           sum(amount_proj_current) AS latest
    FROM actuals WHERE is_spending AND project.project_sk IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT project_sk, project_no,
           unnest(['amount_t1', 'amount_t2', 'amount_proj_current', 'actual']) AS measure_a,
           unnest(['amount_t0', 'amount_t1', 'amount_proj_orig', 'amount_proj_current'])
               AS measure_b,
           unnest([t1, t2, latest, spent]) AS value_a, unnest([t0, t1, original, latest]) AS value_b
    FROM sums
)
SELECT *, list_sum([value_a, -value_b]) AS difference,
       difference / nullif(value_b, 0) AS difference_share
FROM pairs
