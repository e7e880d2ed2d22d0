WITH suppliers AS (
    SELECT company_sk, year, supplier_sk, sum(actual) AS spend,
           count(DISTINCT voucher_no) AS voucher_count
    FROM actuals
    WHERE is_result AND year IS NOT NULL AND supplier_sk IS NOT NULL AND actual IS NOT NULL
    GROUP BY ALL HAVING spend > 0
)
SELECT company_sk, year,
       (row_number() OVER (PARTITION BY company_sk, year ORDER BY spend DESC, supplier_sk))::INT
           AS spend_rank,
       supplier_sk, spend, spend / sum(spend) OVER (PARTITION BY company_sk, year) AS spend_share,
       voucher_count
FROM suppliers QUALIFY spend_rank <= 10
