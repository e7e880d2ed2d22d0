WITH day_keys AS (
    SELECT 'postings' AS table_name, time_sk AS raw_value FROM postings
    UNION ALL SELECT 'budget_lines', time_sk::VARCHAR FROM budget_lines
    UNION ALL SELECT 'opening_balances', time_sk FROM opening_balances
    UNION ALL SELECT 'order_list', time_sk FROM order_list
    UNION ALL SELECT 'floor_areas', time_sk FROM floor_areas
)
SELECT table_name, 'time_sk' AS column_name, raw_value,
       CASE WHEN regexp_full_match(raw_value, '[0-9]{8}') AND raw_value >= '00010101'
                 AND strftime(try_strptime(raw_value, '%Y%m%d'), '%Y%m%d') = raw_value
            THEN 'outside_calendar' ELSE 'unreadable' END AS problem,
       count(*) AS row_count
FROM day_keys WHERE raw_value NOT IN (SELECT time_sk FROM calendar) GROUP BY ALL
UNION ALL
SELECT 'code_lists', 'code', code, 'unreadable', count(*)
FROM loaded_codes WHERE list_name = 'counterparty' AND code IS NOT NULL AND code_no IS NULL
GROUP BY code
