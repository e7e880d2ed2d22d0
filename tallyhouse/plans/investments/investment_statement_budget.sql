WITH terms AS (
    SELECT project.unit_code, year, sum(actual) FILTER (is_spending) AS base,
           sum(budget_t0) FILTER (activity.code = '4410') AS parking,
           sum(budget_t0) FILTER (activity.code IN ('1110', '1115')) AS land,
           sum(budget_t0) FILTER (activity.code = '7510') AS vat,
           sum(budget_t0) FILTER (activity.code = '7120' AND is_spending) AS grant_amount,
           sum(actual) FILTER (is_abortive) AS abortive
    FROM actuals_and_budget WHERE year IS NOT NULL GROUP BY ALL
)
SELECT unit_code, year, list_sum([base, -parking, -abortive, -land]) AS investments, vat,
       grant_amount, list_sum([investments, vat, grant_amount]) AS gross, land, parking, abortive,
       list_sum([gross, land, parking, abortive]) AS net
FROM terms
