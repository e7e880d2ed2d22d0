SELECT 'account' AS dimension, account_sk AS member_sk, account_no AS member_no,
       NULL::VARCHAR AS member_code, account_name AS member_name
FROM accounts
UNION ALL SELECT 'cost_centre', cost_centre_sk, NULL, cost_centre_no, label FROM cost_centres
UNION ALL SELECT 'project', project_sk, NULL, project_no, project_name FROM projects
UNION ALL
SELECT list_name, code_sk, CASE WHEN list_name = 'counterparty' THEN code_no END,
       CASE WHEN list_name <> 'counterparty' THEN code END, name
FROM loaded_codes
