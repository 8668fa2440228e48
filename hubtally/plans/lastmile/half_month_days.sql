-- Each calendar day with the first day of its half month.
SELECT DISTINCT date_id AS grass_date,
       make_date(year(date_id), month(date_id), IF(day(date_id) > 15, 16, 1)) AS period_start
FROM calendar_days
