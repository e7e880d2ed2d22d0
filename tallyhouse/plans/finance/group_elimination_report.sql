SELECT account.owner_account, year, sum(actual) AS gross,
       sum(actual) FILTER (level <> '1') AS after_company,
       sum(actual) FILTER (level NOT IN ('1', '2')) AS after_group,
       sum(actual) FILTER (level NOT IN ('1', '2', '3')) AS after_owner,
       sum(actual) FILTER (level IN ('1', '2', '3')) AS eliminated
FROM (SELECT *, coalesce(counterparty.group_code, '') AS level FROM actuals) GROUP BY ALL
