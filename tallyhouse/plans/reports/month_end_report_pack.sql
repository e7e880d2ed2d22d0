WITH sums AS (
    SELECT company_sk, line.code_sk AS line_sk, line.name AS line_name, line.row_index,
           sum(actual) FILTER (month_start = DATE '2025-08-01') AS in_month,
           sum(actual) FILTER (year = 2025) AS to_date, sum(actual) FILTER (year = 2024) AS earlier,
           sum(budget_t0) FILTER (year = 2025) AS budget
    FROM actuals_and_budget
    WHERE year IN (2024, 2025) AND month(month_start) <= 8 AND line.code_sk IS NOT NULL GROUP BY ALL
),
figures AS (
    SELECT *, dense_rank() OVER (PARTITION BY company_sk ORDER BY row_index NULLS FIRST)
               AS sort_position,
           [in_month, to_date, budget, to_date - coalesce(earlier, 0)][ordinal + 1] AS amount,
           (amount * 100)::HUGEINT AS part, nullif((to_date * 100)::HUGEINT, 0) AS whole,
           (abs(part) * 2000 + abs(whole)) // (2 * abs(whole)) AS permille
    FROM sums, range(4) AS ordinals(ordinal)
)
SELECT company_sk, line_sk, line_name, sort_position, ordinal,
       if(ordinal < 3, amount::DOUBLE, part / whole) AS figure,
       if(ordinal < 3, format('{:,}', round(amount)::HUGEINT),
          if(permille > 0 AND sign(part) <> sign(whole), '-', '')
              || permille // 10 || '.' || permille % 10 || ' %') AS figure_text
FROM figures
