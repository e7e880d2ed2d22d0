SELECT employee_sk, f.employee_no, fte_date, cost_centre_no, fte, contract_from, contract_to,
       period_start, period_end, employment_form, source_system, employment_rate
FROM fte_facts f
LEFT JOIN contract_periods p
       ON p.employee_no = f.employee_no AND month_start = date_trunc('month', fte_date)
