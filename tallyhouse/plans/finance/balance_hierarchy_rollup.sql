SELECT company_sk, year,
       (4 - bit_count(grouping(balance1_name, balance2_name, balance3_name, balance4_name)))::INT
           AS depth,
       balance1_name, balance2_name, balance3_name, balance4_name, sum(opening) AS opening_balance,
       sum(actual) AS movement, list_sum([opening_balance, movement]) AS closing_balance
FROM (SELECT company_sk, year, opening_balance AS opening, actual, account.* FROM flagged
      WHERE is_balance AND year IS NOT NULL AND scenario IN ('Utfall', 'Opening'))
GROUP BY company_sk, year, ROLLUP (balance1_name, balance2_name, balance3_name, balance4_name)
