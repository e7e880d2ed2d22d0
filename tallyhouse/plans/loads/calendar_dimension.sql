SELECT calendar_date, time_sk, strftime(calendar_date, '%Y%m') AS period_code, year,
       quarter(calendar_date)::INT AS quarter, ((month(calendar_date) + 3) // 4)::INT AS tertial,
       month(calendar_date)::INT AS month_no, day(calendar_date)::INT AS day_no,
       isodow(calendar_date)::INT AS weekday_no, isoyear(calendar_date)::INT AS iso_year,
       week(calendar_date)::INT AS iso_week, month_start,
       make_date(year, tertial * 4 - 3, 1) AS tertial_start,
       calendar_date = month_start AS is_first_day,
       calendar_date = last_day(calendar_date) AS is_last_day,
       monthname(calendar_date) AS month_name, dayname(calendar_date) AS weekday_name,
       year || ' T' || tertial AS year_tertial,
       (SELECT count(*) FROM postings WHERE postings.time_sk = calendar.time_sk) AS posting_rows
FROM calendar
