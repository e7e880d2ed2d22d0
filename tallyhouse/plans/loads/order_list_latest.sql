SELECT case_no, line_no, frozen_on, order_status, time_sk, posting_date, company_sk, account_sk,
       cost_centre_sk, project_sk, segment_sk, follow_up_sk, function_sk, supplier_sk,
       follow_up_text, amount_orig, match_dw, match_erp
FROM latest_orders
