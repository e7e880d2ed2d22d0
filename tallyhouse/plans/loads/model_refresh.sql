SELECT 'ledger' AS table_name, count(*) AS row_count FROM stacked
UNION ALL SELECT 'budget', count(*) FROM budget_lines
UNION ALL SELECT 'order_list', count(*) FROM order_list
UNION ALL SELECT 'floor_area', count(*) FROM floor_areas
UNION ALL SELECT 'account', count(*) FROM accounts
UNION ALL SELECT 'cost_centre', count(*) FROM cost_centres
UNION ALL SELECT 'project', count(*) FROM projects
UNION ALL SELECT 'project_detail', count(*) FROM project_details
UNION ALL SELECT 'supplier', count(*) FROM suppliers
UNION ALL SELECT 'maintenance_rule', count(*) FROM maintenance_rules
UNION ALL SELECT 'calendar', count(*) FROM calendar
UNION ALL
SELECT list_name, count(code_sk)
FROM unnest(['company', 'segment', 'counterparty', 'follow_up', 'activity', 'function',
             'voucher_type', 'kind', 'vat_code', 'vat_system', 'statement_line', 'customer',
             'property']) AS lists(list_name)
LEFT JOIN loaded_codes USING (list_name)
GROUP BY list_name
