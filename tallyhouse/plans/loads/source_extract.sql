SELECT posting_period, count(*) AS row_count, sum(actual) FILTER (actual > 0) AS debit,
       sum(actual) FILTER (actual < 0) AS credit, min(voucher_no) AS first_voucher_no,
       max(voucher_no) AS last_voucher_no,
       sum(coalesce(length(voucher_text), 0))::BIGINT AS text_chars
FROM postings GROUP BY ALL
