SELECT voucher_no, sum(coalesce(actual, 0)) AS imbalance, count(*) AS row_count,
       count(*) FILTER (actual IS NULL) AS null_amounts,
       count(sequence_no) - count(DISTINCT sequence_no) AS extra_rows, max(created) AS last_created
FROM postings WHERE voucher_no IS NOT NULL GROUP BY voucher_no HAVING imbalance <> 0
