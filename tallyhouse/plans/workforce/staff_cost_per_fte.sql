WITH facts AS (
    SELECT centre.cost_centre_no, month_start, actual FROM actuals
    WHERE lower(account.level1_name) = 'utgifter/kostnader för personal' AND year IS NOT NULL
    UNION ALL BY NAME
    SELECT cost_centre_no, month_start, fte, employee_no
    FROM fte_facts JOIN calendar ON calendar_date = fte_date
)
SELECT cost_centre_no, month_start, sum(actual) AS staff_cost, sum(facts.fte) AS fte,
       count(DISTINCT employee_no) AS employee_count,
       sum(actual) / nullif(sum(facts.fte), 0) AS cost_per_fte
FROM facts GROUP BY ALL
