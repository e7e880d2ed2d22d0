-- For sources whose files all have the declared types.
WITH cells AS (
    SELECT 'postings' AS source_name, * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS "\0" FROM postings
    ) ON COLUMNS(*))
    UNION ALL SELECT 'budget_lines', * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS "\0" FROM budget_lines
    ) ON COLUMNS(*))
    UNION ALL SELECT 'opening_balances', * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS "\0" FROM opening_balances
    ) ON COLUMNS(*))
    UNION ALL SELECT 'order_list', * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS "\0" FROM order_list
    ) ON COLUMNS(*))
    UNION ALL SELECT 'floor_areas', * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS "\0" FROM floor_areas
    ) ON COLUMNS(*))
)
SELECT source_name, name AS column_name,
       replace(replace(lower(value[1]), 'varchar', 'string'), 'timestamp', 'timestamp_ntz')
           AS declared_type,
       declared_type AS stored_type, value[2] AS row_count, value[2] - value[3] AS null_cells,
       0::BIGINT AS unreadable_cells, NULL::VARCHAR AS example_value
FROM cells
