WITH monthly AS (
    SELECT month_start, sum(actual) FILTER (in_au AND is_spending) AS base,
           sum(actual) FILTER (in_au AND activity.code = '4410') AS parking,
           sum(actual) FILTER (in_au AND activity.code IN ('1110', '1115')) AS land,
           sum(actual) FILTER (in_au_on_any_account AND is_abortive) AS abortive
    FROM actuals GROUP BY month_start
),
averaged AS (
    SELECT m.month_start, avg(base) / 1000 AS base, avg(parking) / 1000 AS parking,
           avg(land) / 1000 AS land, avg(abortive) / 1000 AS abortive
    FROM months m
    LEFT JOIN monthly ON monthly.month_start BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start
                     AND m.month_start - INTERVAL 11 MONTH <= DATE '2025-08-31'
    GROUP BY m.month_start
)
SELECT month_start, abs(list_sum([base, -parking, -abortive, -land])) AS investments,
       abs(parking) AS parking, abs(land) AS land, abs(abortive) AS abortive
FROM averaged
