WITH yearly AS (
    SELECT account_sk, year, (sum(actual) * 100)::HUGEINT AS cents, count(*) AS row_count,
           max(calendar_date) AS last_day, max(created) AS imported
    FROM dated_postings GROUP BY ALL
),
changes AS (
    SELECT now.*, now.cents < earlier.cents AS fell,
           CASE WHEN now.cents > 0 AND earlier.cents > 0
                THEN (2000 * abs(now.cents - earlier.cents) + earlier.cents) // (2 * earlier.cents)
           END AS tenths
    FROM yearly now
    LEFT JOIN yearly earlier ON earlier.account_sk IS NOT DISTINCT FROM now.account_sk
                            AND earlier.year = now.year - 1
)
SELECT account_sk, year, format('{:,}', (sign(cents) * ((abs(cents) + 50) // 100))::BIGINT) AS actual_text,
       format('{:,}.00', row_count) AS rows_text,
       if(fell AND tenths > 0, '-', '') || tenths // 10 || '.' || tenths % 10 || ' %' AS change_text,
       strftime(last_day, '%Y-%m-%d') AS last_day_text, strftime(last_day, '%Y-%m') AS last_month_text,
       strftime(imported, '%Y-%m-%d %H:%M:%S') AS import_text,
       if(last_day <= DATE '2025-08-31', 'TRUE', 'FALSE') AS closed_text
FROM changes
