SELECT scenario, voucher_no, time_sk, coalesce(posting_date, posting_ts::DATE) AS posting_date,
       posting_period, company_sk, account_sk, cost_centre_sk, project_sk, segment_sk,
       counterparty_sk, follow_up_sk, activity_sk, function_sk, voucher_type_sk, kind_sk,
       vat_code_sk, vat_system_sk, supplier_sk, customer_sk, actual, amount_t0, amount_t1, amount_t2,
       amount_proj_orig, amount_proj_current, budget_t0, budget_t1, budget_t2, opening_balance,
       match_dw, match_erp, amount_orig, voucher_text, flat_code, web_url, follow_up_text
FROM stacked
