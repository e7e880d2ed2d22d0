SELECT month_start, account_sk, cost_centre_sk, count(*) AS row_count, sum(actual) AS actual,
       sum(actual) FILTER (created IS NULL OR created < DATE '2025-06-11') AS actual_before,
       count(*) FILTER (created >= DATE '2025-06-11') AS new_rows,
       coalesce(new_rows > 0 AND month_start <= DATE '2025-05-01', false) AS is_restated
FROM postings LEFT JOIN calendar USING (time_sk)
GROUP BY month_start, account_sk, cost_centre_sk
