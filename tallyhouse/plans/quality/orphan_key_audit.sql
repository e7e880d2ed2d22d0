WITH uses AS (
    SELECT CASE scenario WHEN 'Utfall' THEN 'postings' WHEN 'Budget' THEN 'budget_lines' END
               AS table_name, key_column, key
    FROM stacked UNPIVOT INCLUDE NULLS (key FOR key_column IN (
        account_sk, cost_centre_sk, project_sk, company_sk, segment_sk, counterparty_sk,
        follow_up_sk, activity_sk, function_sk, voucher_type_sk, kind_sk, vat_code_sk,
        vat_system_sk, customer_sk))
),
members AS (
    SELECT 'account_sk' AS key_column, account_sk AS member FROM accounts
    UNION ALL SELECT 'cost_centre_sk', cost_centre_sk FROM cost_centres
    UNION ALL SELECT 'project_sk', project_sk FROM projects
    UNION ALL SELECT list_name || '_sk', code_sk FROM loaded_codes
),
links AS (
    SELECT table_name,
           unnest(['account_sk', 'cost_centre_sk', 'project_sk', 'company_sk', 'segment_sk',
                   'counterparty_sk', 'follow_up_sk', 'activity_sk', 'function_sk',
                   'voucher_type_sk', 'kind_sk', 'vat_code_sk', 'vat_system_sk', 'customer_sk'])
               AS key_column
    FROM unnest(['postings', 'budget_lines']) AS sources(table_name)
)
SELECT links.table_name, links.key_column,
       count(uses.key_column) FILTER (key IS NULL) AS null_rows, count(member) AS matched_rows,
       count(key) FILTER (member IS NULL) AS orphan_rows,
       count(DISTINCT key) FILTER (member IS NULL) AS orphan_keys
FROM links
LEFT JOIN uses ON uses.table_name = links.table_name AND uses.key_column = links.key_column
LEFT JOIN members ON members.key_column = uses.key_column AND member = key
GROUP BY ALL
