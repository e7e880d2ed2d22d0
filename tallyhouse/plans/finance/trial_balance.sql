SELECT company_sk, year, account_sk, account.account_no, account.account_name,
       sum(l.opening_balance) AS opening_balance, sum(actual) FILTER (actual > 0) AS debit,
       sum(actual) FILTER (actual < 0) AS credit,
       sum(coalesce(l.opening_balance, actual, 0)) AS closing_balance,
       count(DISTINCT voucher_no) AS voucher_count
FROM ledger l WHERE scenario IN ('Utfall', 'Opening') GROUP BY ALL
