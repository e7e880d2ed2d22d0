WITH monthly AS (
    SELECT cost_centre_sk, month_start, sum(actual) AS amount,
           count(DISTINCT calendar_date) FILTER (actual IS NOT NULL) AS days
    FROM dated_postings GROUP BY ALL
),
seen_from AS (
    SELECT cost_centre_sk, m.month_start, month_end, amount, days, month(m.month_start) AS month_no,
           date_diff('month', monthly.month_start, m.month_start) AS back,
           back BETWEEN 0 AND 11 AND m.month_start - INTERVAL 11 MONTH <= DATE '2025-08-31' AS trails
    FROM monthly, months m
)
SELECT cost_centre_sk, month_start, sum(amount) FILTER (back = 0) AS month_value,
       sum(amount) FILTER (back = 0 AND month_end <= DATE '2025-09-15') AS mtd,
       sum(amount) FILTER (back BETWEEN 0 AND month_no - 1) AS ytd,
       sum(amount) FILTER (back = 1) AS prev_month, sum(amount) FILTER (back = 12) AS prev_year,
       CASE WHEN month_value > 0 AND prev_year > 0 THEN month_value - prev_year END AS yoy_diff,
       yoy_diff / prev_year AS yoy_pct,
       sum(amount) FILTER (back BETWEEN 12 AND month_no + 11) AS prev_ytd,
       (ytd - coalesce(prev_ytd, 0)) / nullif(ytd, 0) AS ytd_yoy_pct,
       sum(amount) FILTER (trails) / sum(days) FILTER (trails) AS r12,
       sum(amount) FILTER (trails) AS ltm, avg(amount) FILTER (trails) AS ltm_avg
FROM seen_from GROUP BY cost_centre_sk, month_start
