WITH facts AS (
    SELECT c.cost_centre_sk, code_sk AS segment_sk, month_start, calendar_date, is_area, amount
    FROM (SELECT cost_centre_sk, segment_sk, time_sk, false AS is_area, actual AS amount FROM postings
          UNION ALL SELECT cost_centre_sk, segment_sk, time_sk, true, area_m2 FROM floor_areas) f
    JOIN calendar USING (time_sk)
    LEFT JOIN cost_centres c ON c.cost_centre_sk = f.cost_centre_sk
    LEFT JOIN code_lists ON code_sk = f.segment_sk AND list_name = 'segment'
),
dated AS (
    SELECT *, max(calendar_date) FILTER (is_area)
                  OVER (PARTITION BY cost_centre_sk, segment_sk, month_start) AS area_date
    FROM facts
)
SELECT cost_centre_sk, segment_sk, month_start, sum(amount) FILTER (NOT is_area) AS actual,
       nullif(count(*) FILTER (NOT is_area), 0) AS posting_rows, area_date,
       sum(amount) FILTER (is_area AND calendar_date = area_date) AS area_m2
FROM dated GROUP BY ALL
