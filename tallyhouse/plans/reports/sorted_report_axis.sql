SELECT cost_centre_sk, segment.code_sk AS segment_sk, line.code_sk AS line_sk,
       segment.name AS segment_name, line.name AS line_name, sum(actual) AS actual,
       (dense_rank() OVER (PARTITION BY cost_centre_sk
                           ORDER BY min(segment.code) NULLS FIRST, min(line.row_index) NULLS FIRST))::INT
           AS sort_position
FROM actuals
LEFT JOIN code_lists segment ON segment.code_sk = actuals.segment_sk AND list_name = 'segment'
GROUP BY 1, 2, 3, 4, 5
