WITH running AS (
    SELECT company_sk, year, voucher_no, sequence_no, account_sk, actual,
           sum(actual) OVER (
               PARTITION BY company_sk, year
               ORDER BY voucher_no NULLS FIRST, sequence_no NULLS FIRST, actual, account_sk NULLS FIRST
               ROWS UNBOUNDED PRECEDING) AS through,
           sum(actual) OVER (PARTITION BY company_sk, year) AS population_total
    FROM dated_postings WHERE actual > 0
)
SELECT company_sk, year, voucher_no, sequence_no, account_sk, actual,
       len([k FOR k IN range(1, 26) IF (2 * k - 1) * population_total > 50 * (through - actual)
                                   AND (2 * k - 1) * population_total <= 50 * through])::INT AS hits,
       population_total
FROM running WHERE hits > 0
