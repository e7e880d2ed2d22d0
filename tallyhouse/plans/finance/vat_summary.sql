SELECT company_sk, month_start, vat_code_sk, vat_system_sk, code AS vat_code, vat_percent,
       count(*) AS row_count, sum(actual) AS base_amount,
       round(sum(actual * vat_percent::DECIMAL(20, 0)) * 0.01, 2) AS vat_amount
FROM postings
JOIN code_lists ON code_sk = vat_code_sk AND list_name = 'vat_code'
LEFT JOIN calendar USING (time_sk)
GROUP BY ALL
