WITH daily AS (
    SELECT account_sk, month_start, calendar_date, sum(actual) AS debit, count(*) AS debits
    FROM dated_postings WHERE actual > 0 GROUP BY ALL
),
monthly AS (
    SELECT account_sk, month_start, sum(debit) AS amount, sum(debits) AS entries,
           sum(debit / debits) AS daily_means, count(*) AS days
    FROM daily GROUP BY ALL
),
seen_from AS (
    SELECT monthly.* REPLACE (m.month_start AS month_start),
           date_diff('month', monthly.month_start, m.month_start) AS back,
           back BETWEEN 0 AND month(m.month_start) - 1 AS to_date,
           back BETWEEN 0 AND 11 AND m.month_start - INTERVAL 11 MONTH <= DATE '2025-08-31' AS trails
    FROM monthly, months m
)
SELECT account_sk, month_start, sum(amount / entries) FILTER (back = 0) AS month_value,
       sum(amount) FILTER (to_date) / sum(entries) FILTER (to_date) AS ytd,
       sum(amount / entries) FILTER (trails) AS ltm, avg(amount / entries) FILTER (trails) AS ltm_avg,
       sum(daily_means) FILTER (trails) / sum(days) FILTER (trails) AS r12
FROM seen_from GROUP BY ALL
