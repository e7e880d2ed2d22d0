SELECT p.project_sk, project_no, final_inspection,
       (final_inspection + INTERVAL 2 YEAR)::DATE AS short_warranty_end,
       (final_inspection + INTERVAL 5 YEAR)::DATE AS long_warranty_end,
       sum(actual) FILTER (calendar_date <= final_inspection + INTERVAL 2 YEAR) AS spent_in_short,
       sum(actual) FILTER (calendar_date <= final_inspection + INTERVAL 5 YEAR) AS spent_in_long,
       DATE '2025-09-15' BETWEEN final_inspection AND long_warranty_end AS is_under_warranty
FROM projects p
LEFT JOIN actuals a ON a.project_sk = p.project_sk AND is_spending
                   AND calendar_date > final_inspection
WHERE final_inspection IS NOT NULL GROUP BY 1, 2, 3
