SELECT property.code_sk AS property_sk, line.code_sk AS line_sk, year, property.code AS property_no,
       property.group_name AS district, line.name AS line_name, line.row_index,
       count(*) AS row_count, sum(actual) AS actual
FROM actuals GROUP BY ALL
