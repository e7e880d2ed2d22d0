SELECT voucher_no, sequence_no, calendar_date, account.account_no, centre.cost_centre_no,
       project.project_no,
       (SELECT code FROM code_lists WHERE code_sk = company_sk AND list_name = 'company')
           AS company_code,
       (SELECT code FROM code_lists WHERE code_sk = segment_sk AND list_name = 'segment')
           AS segment_code,
       counterparty.code_no AS counterparty_no, follow_up.code AS follow_up_code,
       activity.code AS activity_code, func.code AS function_code,
       voucher_type.code AS voucher_type_code,
       (SELECT code FROM code_lists WHERE code_sk = kind_sk AND list_name = 'kind') AS kind_code,
       (SELECT code FROM code_lists WHERE code_sk = vat_code_sk AND list_name = 'vat_code')
           AS vat_code,
       (SELECT code FROM code_lists WHERE code_sk = vat_system_sk AND list_name = 'vat_system')
           AS vat_system_code,
       (SELECT code FROM loaded_codes WHERE code_sk = customer_sk AND list_name = 'customer')
           AS customer_code,
       supplier_sk, actual
FROM actuals
