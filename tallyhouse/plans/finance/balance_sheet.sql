SELECT company_sk, account_sk, m.month_start, account.balance1_name, account.balance2_name,
       sum(f.opening_balance) FILTER (calendar_date <= month_end) AS opening_balance,
       sum(actual) FILTER (f.month_start = m.month_start) AS movement,
       sum(coalesce(f.opening_balance, actual)) FILTER (calendar_date <= month_end) AS closing_balance
FROM flagged f JOIN months m USING (year)
WHERE is_balance AND scenario IN ('Utfall', 'Opening')
GROUP BY ALL
