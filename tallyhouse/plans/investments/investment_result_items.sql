WITH marked AS (
    SELECT *,
           lower(account.level1_name) = 'utgifter/kostnader för personal'
               AND lower(func.code) = 'nyp' AS is_staff,
           lower(account.level1_name) = 'övriga externa rörelseutgifter/kostnader' AS is_other
    FROM actuals_and_budget WHERE year IS NOT NULL
),
terms AS (
    SELECT project_sk, year, sum(actual) FILTER (account.account_no = 3871) AS capitalised,
           sum(actual) FILTER (is_abortive) AS abortive,
           [sum(actual) FILTER (is_staff), capitalised, sum(actual) FILTER (is_other), abortive]
               AS booked,
           [sum(budget_t0) FILTER (is_staff), capitalised, sum(budget_t0) FILTER (is_other), abortive]
               AS budgeted
    FROM marked GROUP BY project_sk, year
)
SELECT project_sk, year, unnest(range(5))::INT AS ordinal,
       unnest(['Total personalkostnad', 'Avgår PL-aktivering',
               'Övriga administrativa kostnader inkl juridiska kostnader/tvist samt projekt och fastighet + övr int',
               'Förgävesprojektering', 'Total resultatposter']) AS line_name,
       unnest(list_append(booked, coalesce(list_sum(booked), 0))) AS with_actual,
       unnest(list_append(budgeted, coalesce(list_sum(budgeted), 0))) AS with_budget,
       unnest([NULL, NULL, NULL, NULL, 1]) AS is_total
FROM terms
