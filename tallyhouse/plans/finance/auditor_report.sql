WITH described AS (
    SELECT year, company.code AS company_code, account.account_no, supplier_no,
           voucher_type.code AS voucher_type_code, voucher_no, opening_balance, actual
    FROM ledger
    LEFT JOIN code_lists company ON company.code_sk = company_sk AND list_name = 'company'
    LEFT JOIN suppliers USING (supplier_sk)
    WHERE scenario IN ('Utfall', 'Opening')
)
SELECT year, 3 - bit_count(grouping(company_code, account_no, supplier_no)) AS row_depth,
       company_code, account_no, supplier_no, grouping(voucher_type_code) = 1 AS is_column_total,
       voucher_type_code, sum(opening_balance) AS opening_balance,
       sum(actual) FILTER (actual > 0) AS debit, sum(actual) FILTER (actual < 0) AS credit,
       coalesce(sum(opening_balance), 0) + coalesce(sum(actual), 0) AS closing_balance,
       count(DISTINCT voucher_no) AS voucher_count
FROM described
GROUP BY year, ROLLUP (company_code, account_no, supplier_no), ROLLUP (voucher_type_code)
