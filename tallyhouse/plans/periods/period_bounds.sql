WITH weekdays AS (
    SELECT time_sk, calendar_date, unnest(['week', 'month', 'quarter', 'tertial', 'year']) AS grain,
           unnest([date_trunc('week', calendar_date), month_start, date_trunc('quarter', calendar_date),
                   make_date(year, (month(calendar_date) - 1) // 4 * 4 + 1, 1),
                   make_date(year, 1, 1)])::DATE AS period_start
    FROM calendar WHERE isodow(calendar_date) <= 5
)
SELECT grain, period_start, min(calendar_date) AS first_day, max(calendar_date) AS last_day,
       count(DISTINCT calendar_date)::INT AS day_count, count(p.time_sk) AS posting_rows,
       min(calendar_date) FILTER (p.time_sk IS NOT NULL) AS first_posted,
       max(calendar_date) FILTER (p.time_sk IS NOT NULL) AS last_posted
FROM weekdays LEFT JOIN postings p ON p.time_sk = weekdays.time_sk GROUP BY ALL
