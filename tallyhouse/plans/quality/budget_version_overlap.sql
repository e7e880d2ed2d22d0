WITH versioned AS (
    SELECT *, lower(budget_version) AS version,
           first_value(lower(budget_version)) OVER (
               PARTITION BY cost_centre_sk, account_sk, project_sk, year
               ORDER BY created DESC NULLS LAST, lower(budget_version) DESC NULLS LAST) AS latest
    FROM budget_lines JOIN calendar ON calendar.time_sk = budget_lines.time_sk::VARCHAR
)
SELECT cost_centre_sk, account_sk, project_sk, year, count(DISTINCT [version]) AS version_count,
       sum(budget_t0) AS all_versions, latest AS latest_version,
       sum(budget_t0) FILTER (version IS NOT DISTINCT FROM latest) AS latest_only,
       sum(budget_t0) FILTER (version IS DISTINCT FROM latest) AS excess
FROM versioned GROUP BY ALL HAVING version_count > 1
