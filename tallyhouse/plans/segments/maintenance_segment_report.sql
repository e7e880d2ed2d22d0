WITH placed AS (
    SELECT property.code_sk AS property_sk, year, actual, budget_t0, amount_orig, report,
           matching_lines[1] AS line_no
    FROM maintenance_rows WHERE report = 'segment' AND scenario <> 'Opening'
)
SELECT property_sk, year, line_no,
       CASE WHEN line_no IS NULL THEN 'Other maintenance' ELSE line_name END AS line_name,
       count(*) AS row_count, sum(actual) AS actual, sum(budget_t0) AS budget_t0,
       sum(amount_orig) AS ordered
FROM placed LEFT JOIN maintenance_lines USING (report, line_no)
GROUP BY ALL
