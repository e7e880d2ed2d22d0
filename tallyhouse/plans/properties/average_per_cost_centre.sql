SELECT property.group_name AS district, line.name AS line_name, year,
       count(DISTINCT cost_centre_sk) FILTER (a.actual IS NOT NULL) AS cost_centres,
       sum(a.actual) AS actual, sum(a.actual) / cost_centres AS cost_centre_avg
FROM actuals a
WHERE centre.cost_centre_sk IS NOT NULL AND line.code_sk IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2, 3
