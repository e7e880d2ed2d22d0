SELECT voucher_no, sequence_no, time_sk, account.account_no, cost_centre_sk, actual, voucher_text,
       web_url
FROM actuals
WHERE account.flag_mgmt IS DISTINCT FROM 2 AND line_row < 7 AND is_ordinary AND is_spending
  AND (upper(func.code) = 'NYP' OR centre.label LIKE '1%')
