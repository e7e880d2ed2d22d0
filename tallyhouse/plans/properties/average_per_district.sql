WITH districts AS (
    SELECT account.level1_id, year, property.group_name AS district, sum(actual) AS actual
    FROM actuals WHERE year IS NOT NULL GROUP BY ALL
)
SELECT own.*, count(other.actual) AS district_count, avg(other.actual) AS district_avg
FROM districts own
JOIN districts other ON other.year = own.year AND other.level1_id IS NOT DISTINCT FROM own.level1_id
GROUP BY ALL
