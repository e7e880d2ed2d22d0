WITH yearly AS (
    SELECT year,
           [sum(actual) FILTER (line_row < 7), sum(actual) FILTER (in_management),
            sum(actual) FILTER (in_shared), sum(actual) FILTER (in_external),
            sum(actual) FILTER (in_au), sum(actual) FILTER (in_operations),
            sum(actual) FILTER (in_lth), sum(actual) FILTER (in_administration)] AS amounts
    FROM actuals WHERE year IS NOT NULL GROUP BY year
)
SELECT year, unnest(range(8))::INT AS ordinal,
       unnest(['Resultaträkning', 'Total förvaltning', 'Kst 2998', 'Total förvaltning ext', 'AU',
               'Drift', 'LTH', 'Adm Kst']) AS segment_name,
       unnest(amounts) AS amount
FROM yearly
