SELECT as_of, account_sk,
       CASE WHEN calendar_date <= last_closed_day THEN 'Stängd månad'
            WHEN calendar_date > last_closed_day THEN 'Framtida månad' END AS month_state,
       last_closed_day, count(*) AS row_count, sum(actual) AS actual
FROM (SELECT *, unnest(['2025-01-05', '2025-09-10', '2025-09-11'])::DATE AS as_of,
             unnest(['2024-11-30', '2025-07-31', '2025-08-31'])::DATE AS last_closed_day
      FROM postings LEFT JOIN calendar USING (time_sk))
GROUP BY ALL
