SELECT p.*, count(f.employee_no) AS fte_rows, sum(fte) AS fte
FROM contract_periods p
LEFT JOIN fte_facts f ON p.employee_no = f.employee_no AND month_start = date_trunc('month', fte_date)
GROUP BY ALL
