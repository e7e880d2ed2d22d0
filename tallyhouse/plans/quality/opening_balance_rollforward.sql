SELECT company_sk, account_sk, cost_centre_sk, checked::INT AS year,
       coalesce(sum(opening_balance) FILTER (flagged.year < checked), 0)
           + coalesce(sum(actual) FILTER (flagged.year < checked), 0) AS expected,
       coalesce(sum(opening_balance) FILTER (flagged.year = checked), 0) AS reported,
       reported - expected AS difference
FROM flagged JOIN range(2021, 2026) AS years(checked) ON flagged.year BETWEEN checked - 1 AND checked
WHERE is_balance
GROUP BY company_sk, account_sk, cost_centre_sk, checked
HAVING difference <> 0
