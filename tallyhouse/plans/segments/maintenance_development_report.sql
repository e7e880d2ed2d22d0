WITH taken AS (
    SELECT project_sk, year, actual, budget_t0, report, matching_lines
    FROM maintenance_rows
    WHERE report = 'development' AND upper(project.unit_code) IN ('NY', 'OM')
      AND scenario IN ('Utfall', 'Budget')
),
placed AS (
    SELECT taken.*, false AS is_total, line_no, line_name
    FROM taken JOIN maintenance_lines USING (report) WHERE line_no IN matching_lines
    UNION ALL SELECT *, false, NULL, 'Other maintenance' FROM taken WHERE matching_lines IS NULL
    UNION ALL SELECT *, true, NULL, NULL FROM taken
)
SELECT project_sk, year, is_total, line_no, line_name, count(*) AS row_count,
       sum(actual) AS actual, sum(budget_t0) AS budget_t0
FROM placed GROUP BY ALL
