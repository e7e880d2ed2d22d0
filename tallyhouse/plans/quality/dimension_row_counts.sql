WITH members AS (
    SELECT 'account' AS dimension, account_sk AS key FROM accounts
    UNION ALL SELECT 'project', project_sk FROM projects
    UNION ALL SELECT 'customer', code_sk FROM loaded_codes WHERE list_name = 'customer'
),
uses AS (
    SELECT 'account' AS dimension, account_sk AS key, year FROM dated_postings
    UNION SELECT 'project', project_sk, year FROM dated_postings
    UNION SELECT 'customer', customer_sk, year FROM dated_postings
),
cells AS (SELECT DISTINCT unnest(['account', 'customer', 'project']) AS dimension, year FROM months)
SELECT dimension, year,
       (SELECT nullif(count(*), 0) FROM members WHERE dimension = cells.dimension) AS member_count,
       (SELECT nullif(count(*), 0) FROM members JOIN uses USING (dimension, key)
        WHERE dimension = cells.dimension AND year = cells.year) AS used_count
FROM cells
