SELECT source_name, company_sk, count(*) AS row_count, max(created) AS latest_import,
       max(max(created)) OVER (PARTITION BY source_name) AS source_latest_import,
       (DATE '2025-09-15' - max(created)::DATE)::INT AS age_days
FROM (SELECT 'postings' AS source_name, company_sk, created FROM postings
      UNION ALL SELECT 'budget_lines', company_sk, created FROM budget_lines)
GROUP BY source_name, company_sk
