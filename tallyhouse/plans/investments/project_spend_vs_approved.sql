WITH spending AS (
    SELECT project_sk, month_start, actual,
           sum(actual) OVER (PARTITION BY project_sk ORDER BY month_start) AS by_month_end
    FROM actuals WHERE is_spending AND year IS NOT NULL AND actual IS NOT NULL
)
SELECT project_sk, project_no, approved_amount, coalesce(sum(actual), 0) AS spent,
       approved_amount - spent AS remaining, spent / nullif(approved_amount, 0) AS used_share,
       min(month_start) FILTER (by_month_end > approved_amount) AS first_overrun_month
FROM projects LEFT JOIN spending USING (project_sk)
WHERE approved_amount IS NOT NULL
GROUP BY project_sk, project_no, approved_amount
