SELECT lower(account_type) AS account_type, lower(pnl_group) AS pnl_group, count(*) AS account_count,
       nullif(count(level1_id), 0) AS level1_count, nullif(count(level2_id), 0) AS level2_count,
       nullif(count(level3_id), 0) AS level3_count, nullif(count(level4_id), 0) AS level4_count,
       nullif(count(level5_id), 0) AS level5_count
FROM accounts GROUP BY 1, 2
