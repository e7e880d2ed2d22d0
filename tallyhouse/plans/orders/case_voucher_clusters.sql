WITH RECURSIVE cases AS (
    SELECT DISTINCT lower(case_no) AS case_key FROM order_list WHERE case_no IS NOT NULL
),
booked AS (SELECT case_key, voucher_no, actual FROM postings JOIN cases ON case_key = lower(voucher_text)),
links AS (
    SELECT DISTINCT one.case_key, other.case_key AS neighbour
    FROM booked one JOIN booked other USING (voucher_no)
),
reached AS (
    SELECT case_key, case_key AS origin FROM cases
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (case_key) WHERE origin < neighbour
),
members AS (SELECT case_key, min(origin) AS cluster_key FROM reached GROUP BY case_key)
SELECT case_key, cluster_key, count(*) OVER (PARTITION BY cluster_key) AS cluster_cases,
       sum(sum(actual)) OVER (PARTITION BY cluster_key) AS cluster_actual
FROM members LEFT JOIN booked USING (case_key) GROUP BY case_key, cluster_key
