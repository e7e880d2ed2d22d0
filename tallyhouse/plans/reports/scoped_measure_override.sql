WITH abandoned AS (
    SELECT cost_centre_sk AS centre_sk, sum(actual) AS override_actual
    FROM actuals WHERE is_abortive AND account.flag_mgmt = 1 GROUP BY ALL
)
SELECT cost_centre_sk, account.account_no, sum(actual) AS plain_actual,
       sum(actual) FILTER (follow_up.code = '907') AS narrowed_actual, override_actual
FROM actuals LEFT JOIN abandoned ON centre_sk IS NOT DISTINCT FROM cost_centre_sk
WHERE account.account_no BETWEEN 4000 AND 4999 AND account.flag_mgmt = 1
GROUP BY ALL
