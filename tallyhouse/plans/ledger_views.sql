-- Views that the statement beside each job may use.
WITH calendar AS (
    SELECT strftime(day, '%Y%m%d') AS time_sk, day::DATE AS calendar_date, year(day)::INT AS year,
           date_trunc('month', day)::DATE AS month_start
    FROM generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(day)
),
months AS (
    SELECT DISTINCT month_start, last_day(month_start) AS month_end, year FROM calendar
),
linked_lines AS (
    SELECT * FROM code_lists WHERE list_name = 'statement_line'
    QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY code_sk) = 1
),
linked_properties AS (
    SELECT * FROM code_lists WHERE list_name = 'property' AND is_current = 1
    QUALIFY row_number() OVER (PARTITION BY lower(code) ORDER BY code_sk) = 1
),
loaded_codes AS (
    SELECT *,
           CASE WHEN regexp_full_match(code, ' *[+-]?[0-9]+ *') THEN try_cast(code AS BIGINT) END
               AS code_no
    FROM code_lists
    WHERE (list_name <> 'customer' OR code IS DISTINCT FROM '')
      AND (list_name <> 'property' OR is_current = 1)
),
latest_orders AS (
    SELECT * REPLACE (
        CASE WHEN company_sk = floor(company_sk) THEN try_cast(company_sk AS BIGINT) END
            AS company_sk,
        CASE WHEN follow_up_sk = floor(follow_up_sk) THEN try_cast(follow_up_sk AS BIGINT) END
            AS follow_up_sk,
        CASE WHEN function_sk = floor(function_sk) THEN try_cast(function_sk AS BIGINT) END
            AS function_sk)
    FROM order_list WHERE frozen_on = (SELECT max(frozen_on) FROM order_list)
),
stacked AS NOT MATERIALIZED (
    SELECT 'Utfall' AS scenario, * FROM postings
    UNION ALL BY NAME
    SELECT 'Budget' AS scenario, * EXCLUDE (voucher_no) REPLACE (time_sk::VARCHAR AS time_sk)
    FROM budget_lines
    UNION ALL BY NAME
    SELECT 'Opening' AS scenario, * FROM opening_balances
    UNION ALL BY NAME
    SELECT 'Order' AS scenario, * FROM latest_orders
),
-- Every ledger row with its dates, and each of its members as a struct.
ledger AS NOT MATERIALIZED (
    SELECT s.*, calendar_date, year, month_start, account, centre, project, line, property,
           counterparty, follow_up, activity, func, voucher_type
    FROM stacked s
    LEFT JOIN calendar ON calendar.time_sk = s.time_sk
    LEFT JOIN accounts account ON account.account_sk = s.account_sk
    LEFT JOIN cost_centres centre ON centre.cost_centre_sk = s.cost_centre_sk
    LEFT JOIN projects project ON project.project_sk = s.project_sk
    LEFT JOIN linked_lines line ON lower(line.name) = lower(account.pnl_group)
    LEFT JOIN linked_properties property ON lower(property.code) = lower(centre.property_no)
    LEFT JOIN loaded_codes counterparty
           ON counterparty.code_sk = s.counterparty_sk AND counterparty.list_name = 'counterparty'
    LEFT JOIN code_lists follow_up
           ON follow_up.code_sk = s.follow_up_sk AND follow_up.list_name = 'follow_up'
    LEFT JOIN code_lists activity
           ON activity.code_sk = s.activity_sk AND activity.list_name = 'activity'
    LEFT JOIN code_lists func ON func.code_sk = s.function_sk AND func.list_name = 'function'
    LEFT JOIN code_lists voucher_type
           ON voucher_type.code_sk = s.voucher_type_sk AND voucher_type.list_name = 'voucher_type'
),
-- The ledger with a flag for each business segment and for the terms that statements share.
flagged AS NOT MATERIALIZED (
    SELECT *,
        coalesce(line.row_index, 0) AS line_row,
        coalesce(follow_up.group_code, '') <> '917' AS is_ordinary,
        lower(account.account_type) = 'result' AS is_result,
        lower(account.account_type) = 'balance' AS is_balance,
        coalesce(upper(voucher_type.code), '') NOT IN ('AM', 'AT', 'YE', 'YEM') AS is_spending,
        account.account_no IN (4921, 6399, 7998) AND follow_up.code = '907' AS is_abortive,
        is_ordinary AND account.flag_mgmt IS DISTINCT FROM 2 AND centre.flag_mgmt = 1
            AND project.flag_mgmt = 1 AND follow_up.flag_mgmt = 1 AND line_row < 7 AND line_row <> 5
            AND coalesce(account.account_no, 0) NOT IN (3541, 4798)
            AND coalesce(counterparty.code_no, 0) NOT IN (999, 6009, 6010, 9999) AS in_management,
        is_ordinary AND account.flag_cc IS DISTINCT FROM 2 AND counterparty.flag_cc IS DISTINCT FROM 2
            AND follow_up.flag_cc = 1 AND centre.cost_centre_no = '2998' AND line_row < 5 AS in_shared,
        account.flag_ext IS DISTINCT FROM 2 AND centre.flag_ext = 1 AND follow_up.flag_ext = 1
            AND project.flag_ext = 1 AND counterparty.flag_ext = 1 AS in_external,
        is_ordinary AND account.flag_au IS DISTINCT FROM 2 AND follow_up.flag_au = 1
            AND centre.cost_centre_no = '2990' AND line_row < 7 AS in_au_on_any_account,
        in_au_on_any_account AND coalesce(account.account_no, 0) < 7700 AS in_au,
        is_ordinary AND follow_up.flag_ops = 1 AND centre.cost_centre_no LIKE '2%' AS in_operations,
        account.account2_no = 4513 AS in_lth,
        is_ordinary AND centre.adm_op_id = '10' AND centre.label LIKE '1%' AS in_administration
    FROM ledger
),
actuals AS NOT MATERIALIZED (SELECT * FROM flagged WHERE scenario = 'Utfall'),
actuals_and_budget AS NOT MATERIALIZED (SELECT * FROM flagged WHERE scenario IN ('Utfall', 'Budget')),
dated_postings AS NOT MATERIALIZED (SELECT * FROM postings JOIN calendar USING (time_sk)),
maintenance_reports(report) AS (VALUES ('segment'), ('development')),
-- Maintenance, once for each report, with the line of each rule that it matches.
maintenance_rows AS NOT MATERIALIZED (
    SELECT * EXCLUDE (line_no), (
        SELECT list(r.line_no ORDER BY r.rule_sk) FROM maintenance_rules r
        WHERE lower(r.report) = maintenance_reports.report
          AND (r.account_from IS NULL OR account.account_no >= r.account_from)
          AND (r.account_to IS NULL OR account.account_no <= r.account_to)
          AND (r.unit_code IS NULL OR lower(project.unit_code) = lower(r.unit_code))
          AND (r.follow_up_code IS NULL OR lower(follow_up.code) = lower(r.follow_up_code))
    ) AS matching_lines
    FROM flagged, maintenance_reports WHERE line_row = 3
),
maintenance_lines AS (
    SELECT lower(report) AS report, line_no, first(line_name ORDER BY rule_sk) AS line_name
    FROM maintenance_rules GROUP BY 1, 2
),
schedule_slices AS (
    SELECT employee_no, month_start,
           CASE WHEN hire_date IS NULL THEN month_start
                ELSE greatest(valid_from, hire_date, month_start) END AS period_start,
           least(valid_to, leave_date, month_end) AS period_end, employment_rate
    FROM work_schedules
    JOIN employments USING (employee_no)
    JOIN months ON valid_from <= month_end AND (valid_to >= month_start OR valid_to IS NULL)
    WHERE month_start <= DATE '2025-09-15' AND period_start < period_end
),
contract_periods AS (
    SELECT employee_no, month_start, min(period_start) AS period_start,
           max(period_end) AS period_end, max(employment_rate) AS employment_rate
    FROM schedule_slices GROUP BY ALL
)
