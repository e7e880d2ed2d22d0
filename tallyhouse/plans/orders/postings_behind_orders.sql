SELECT voucher_no, time_sk, account_sk, supplier_sk, actual, voucher_text
FROM postings
WHERE lower(voucher_text) IN (
    SELECT lower(case_no) FROM order_list WHERE lower(order_status) = 'cancelled')
