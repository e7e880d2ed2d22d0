SELECT 'Budget' AS scenario,
       * EXCLUDE (voucher_no, sequence_no, transaction_date, created, budget, budget_proj_orig,
                  budget_proj_current)
FROM budget_lines
