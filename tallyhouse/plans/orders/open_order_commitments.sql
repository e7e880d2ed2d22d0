WITH cases AS (
    SELECT lower(case_no) AS case_key, count(*) AS order_rows, sum(amount_orig) AS ordered,
           sum(match_dw) AS match_dw, sum(match_erp) AS match_erp
    FROM latest_orders WHERE case_no IS NOT NULL GROUP BY ALL
),
booked AS (SELECT lower(voucher_text) AS case_key, sum(actual) AS posted FROM postings GROUP BY ALL)
SELECT *, coalesce(match_dw, 0) - coalesce(match_erp, 0) AS match_gap,
       greatest(coalesce(ordered, 0) - coalesce(posted, 0), 0) AS committed
FROM cases LEFT JOIN booked USING (case_key)
