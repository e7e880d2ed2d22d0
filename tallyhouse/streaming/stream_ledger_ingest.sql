SELECT 'Utfall' AS scenario, voucher_no, time_sk, posting_ts::DATE AS posting_date, company_sk,
       account_sk, cost_centre_sk, project_sk, actual, voucher_text
FROM postings
