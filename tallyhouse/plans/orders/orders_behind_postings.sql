SELECT case_no, line_no, frozen_on, order_status, cost_centre_sk, supplier_sk, amount_orig, description
FROM order_list WHERE lower(case_no) IN (SELECT lower(voucher_text) FROM actuals WHERE in_lth)
