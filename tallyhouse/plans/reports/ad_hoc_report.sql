WITH booked AS (
    SELECT company.code AS company_code, line.name AS line_name, year, (month(month_start) + 3) // 4
               AS tertial, line_row < 7 AS in_result, in_management, sum(actual) AS actual,
           sum(budget_t0) AS budget, sum(opening_balance) AS opening, sum(amount_orig) AS ordered
    FROM flagged
    LEFT JOIN code_lists company ON company.code_sk = company_sk AND list_name = 'company'
    WHERE year BETWEEN 2023 AND 2025 GROUP BY ALL
),
places AS (
    SELECT name AS shown_line, dense_rank() OVER (ORDER BY min(row_index) NULLS FIRST) AS place
    FROM code_lists WHERE list_name = 'statement_line' AND name IS NOT NULL GROUP BY name
),
seen AS (
    SELECT *, if(depth = 1, line_name, NULL) AS shown_line,
           if(business_segment_ordinal = 0, in_result, in_management)
               AND year = shown_year - years_back
               AND if(to_date, tertial <= shown_tertial, tertial = shown_tertial) AS counts
    FROM booked, (VALUES (0), (1)) AS depths(depth), (VALUES (2024), (2025)) AS years(shown_year),
         (VALUES (1), (2), (3)) AS tertials(shown_tertial),
         (VALUES (0, 'Resultaträkning'), (1, 'Total förvaltning'))
             AS segments(business_segment_ordinal, business_segment),
         (VALUES (0, 'Value', false, 0), (1, 'Year to date', true, 0),
                 (2, 'Previous year to date', true, 1))
             AS items(time_item_ordinal, time_item, to_date, years_back)
)
SELECT company_code, depth, shown_line AS line_name, 'tertial' AS grain,
       make_date(shown_year, shown_tertial * 4 - 3, 1) AS period_start, business_segment_ordinal,
       business_segment, time_item_ordinal, time_item,
       abs(sum(seen.actual) FILTER (counts)) / 1000 AS actual,
       abs(sum(seen.budget) FILTER (counts)) / 1000 AS budget,
       sum(list_sum([seen.actual, -seen.budget])) FILTER (counts) / 1000 AS over_budget,
       abs(sum(opening) FILTER (counts)) / 1000 AS opening_balance,
       abs(sum(seen.ordered) FILTER (counts)) / 1000 AS ordered,
       coalesce(max(place), 0) AS line_name_position
FROM seen LEFT JOIN places USING (shown_line) GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
