SELECT (4 - bit_count(grouping(unit_code, project_no, main_activity, activity_code)))::INT AS depth,
       unit_code, project_no, main_activity, activity_code, count(*) AS row_count,
       sum(actual) AS actual, sum(amount_proj_orig) AS amount_proj_orig,
       sum(amount_proj_current) AS amount_proj_current
FROM (SELECT *, project.unit_code, project.project_no, activity.group_code AS main_activity,
             activity.code AS activity_code
      FROM actuals)
GROUP BY ROLLUP (unit_code, project_no, main_activity, activity_code)
HAVING row_count > 0
