WITH booked AS (
    SELECT property.group_name AS district, month_start AS month, sum(actual) AS actual
    FROM actuals WHERE in_operations AND year IS NOT NULL GROUP BY ALL
),
readings AS (
    SELECT property.group_name AS district, cost_centre_sk, segment_sk, calendar_date,
           month_start AS month, sum(area_m2) AS area_m2
    FROM floor_areas JOIN calendar USING (time_sk) JOIN cost_centres USING (cost_centre_sk)
    LEFT JOIN linked_properties property ON lower(property.code) = lower(property_no)
    WHERE cost_centre_no LIKE '2%' GROUP BY ALL
),
seen AS (
    SELECT *, datediff('month', month, month_start) BETWEEN 0 AND 11 AS is_recent,
           max(calendar_date) FILTER (is_recent)
               OVER (PARTITION BY cost_centre_sk, segment_sk, month_start) AS last_read
    FROM (FROM booked UNION ALL BY NAME FROM readings), months
    WHERE month_start <= DATE '2025-08-01'
),
cells AS (
    SELECT district, month_start, sum(actual) FILTER (is_recent) AS ltm,
           sum(area_m2) FILTER (calendar_date = last_read) AS area_m2
    FROM seen GROUP BY ALL
)
SELECT *, ltm / nullif(area_m2, 0) AS per_m2, avg(per_m2) OVER whole_month AS district_avg,
       sum(ltm) OVER whole_month / nullif(sum(area_m2) OVER whole_month, 0) AS overall_per_m2
FROM cells WINDOW whole_month AS (PARTITION BY month_start)
