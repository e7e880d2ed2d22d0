WITH readings AS (
    SELECT * FROM floor_areas JOIN calendar USING (time_sk)
    QUALIFY calendar_date = max(calendar_date) OVER (PARTITION BY cost_centre_sk, segment_sk, year)
),
facts AS (
    SELECT property.code_sk AS property_sk, year, actual FROM actuals
    WHERE line_row IN (2, 3) AND year IS NOT NULL
    UNION ALL BY NAME
    SELECT code_sk AS property_sk, year, area_m2 AS area FROM readings
    LEFT JOIN cost_centres USING (cost_centre_sk)
    LEFT JOIN linked_properties ON lower(code) = lower(property_no)
)
SELECT property_sk, year, sum(actual) AS cost_amount, sum(area) AS area_m2,
       sum(actual) / nullif(sum(area), 0) AS cost_per_m2
FROM facts GROUP BY ALL
