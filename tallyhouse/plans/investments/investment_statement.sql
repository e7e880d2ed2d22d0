WITH terms AS (
    SELECT project_sk, year, sum(actual) FILTER (is_spending) AS base,
           sum(actual) FILTER (activity.code = '4410') AS parking,
           sum(actual) FILTER (activity.code IN ('1110', '1115')) AS land,
           sum(actual) FILTER (activity.code = '7510') AS vat,
           sum(actual) FILTER (activity.code = '7120' AND is_spending) AS grant_amount,
           sum(actual) FILTER (is_abortive) AS abortive,
           list_sum([base, -parking, -abortive, -land]) AS investments,
           list_sum([investments, vat, grant_amount]) AS gross,
           list_sum([gross, land, parking, abortive]) AS net
    FROM actuals WHERE year IS NOT NULL GROUP BY project_sk, year
)
SELECT project_sk, year, unnest(range(8))::INT AS ordinal,
       unnest(['Investeringar', 'Investeringsmoms', 'Investeringsstöd', 'Summa investeringar brutto',
               'Mark och aktier', 'P-lösen', 'Förgävesprojektering', 'Summa investeringar netto'])
           AS line_name,
       unnest([investments, vat, grant_amount, gross, land, parking, abortive, net]) AS amount,
       unnest([NULL, NULL, NULL, 1, NULL, NULL, NULL, 1]) AS is_total
FROM terms
