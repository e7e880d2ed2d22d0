SELECT code_sk AS customer_sk, code AS customer_code, name AS customer_name, count(*) AS row_count,
       sum(actual) FILTER (is_result) AS result_actual
FROM actuals LEFT JOIN loaded_codes ON code_sk = actuals.customer_sk AND list_name = 'customer'
GROUP BY ALL
