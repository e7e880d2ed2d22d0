WITH monthly AS (
    SELECT account_sk, month_start, sum(actual) AS amount FROM dated_postings GROUP BY ALL
),
periods AS (
    SELECT grain, length, month_end, (month_start - to_months(length - 1))::DATE AS period_start,
           month_start - INTERVAL 11 MONTH <= DATE '2025-08-31' AS has_begun
    FROM months JOIN (VALUES ('quarter', 3), ('tertial', 4), ('year', 12)) AS grains(grain, length)
      ON month(month_start) % length = 0
)
SELECT account_sk, grain, period_start,
       sum(amount) FILTER (back BETWEEN 0 AND length - 1) AS period_value,
       sum(amount) FILTER (back = 0 AND month_end <= DATE '2025-09-15') AS mtd,
       sum(amount) FILTER (back BETWEEN 0 AND month(month_end) - 1) AS ytd,
       sum(amount) FILTER (back BETWEEN 1 AND length) AS prev_month,
       sum(amount) FILTER (back BETWEEN 12 AND length + 11) AS prev_year,
       CASE WHEN period_value > 0 AND prev_year > 0 THEN period_value - prev_year END AS yoy_diff,
       yoy_diff / prev_year AS yoy_pct,
       sum(amount) FILTER (back BETWEEN 0 AND 11 AND has_begun) AS ltm
FROM (SELECT *, date_diff('month', month_start, month_end) AS back FROM monthly, periods)
GROUP BY account_sk, grain, period_start
