WITH spending AS (
    SELECT project_sk, sum(actual) AS spent,
           sum(actual) FILTER (supplier_sk = contractor_sk) AS contractor_spent,
           sum(actual) FILTER (supplier_sk IS NOT NULL AND supplier_sk IS DISTINCT FROM contractor_sk)
               AS other_spent
    FROM actuals JOIN project_details USING (project_sk)
    WHERE is_spending AND year IS NOT NULL GROUP BY ALL
),
portfolio AS (
    SELECT *, coalesce(final_inspection, DATE '2025-09-15') - planned_end AS delay
    FROM projects JOIN project_details USING (project_sk) LEFT JOIN spending USING (project_sk)
)
SELECT manager, phase, min(phase_order) AS phase_order, count(*) AS project_count,
       count(*) FILTER (delay > 0) AS late_count, avg(delay) FILTER (delay > 0) AS mean_delay_days,
       sum(approved_amount) AS approved, sum(spent) AS spent,
       sum(contractor_spent) AS contractor_spent, sum(other_spent) AS other_supplier_spent
FROM portfolio GROUP BY ALL
