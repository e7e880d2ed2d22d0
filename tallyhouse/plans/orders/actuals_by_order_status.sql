WITH statuses AS (
    SELECT lower(case_no) AS case_key, false AS is_total, order_status FROM order_list
    UNION SELECT lower(case_no), true, NULL FROM order_list
)
SELECT year, is_total, order_status, count(*) AS row_count, sum(actual) AS actual
FROM postings JOIN statuses ON case_key = lower(voucher_text) LEFT JOIN calendar USING (time_sk)
GROUP BY ALL
