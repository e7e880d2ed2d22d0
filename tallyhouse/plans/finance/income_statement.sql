WITH booked AS (
    SELECT company_sk, year, line.code_sk AS line_sk, line.row_index,
           line.is_subtotal IS DISTINCT FROM 1 AS is_detail, sum(actual) AS actual,
           sum(budget_t0) AS budget_t0
    FROM actuals_and_budget WHERE year IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT company_sk, year, layout.code_sk AS line_sk, layout.row_index, layout.name AS line_name,
           coalesce(layout.is_subtotal = 1, false) AS is_subtotal, actual, budget_t0,
           is_detail AND CASE WHEN layout.is_subtotal = 1 THEN booked.row_index < layout.row_index
                              ELSE booked.line_sk = layout.code_sk END AS counts
    FROM booked JOIN code_lists layout ON list_name = 'statement_line'
)
SELECT company_sk, year, line_sk, row_index, line_name, is_subtotal,
       sum(actual) FILTER (counts) AS actual, sum(budget_t0) FILTER (counts) AS budget_t0
FROM placed GROUP BY ALL
