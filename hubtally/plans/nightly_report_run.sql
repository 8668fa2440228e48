-- The size and date range of each of the four report tables.
WITH dated AS (
    SELECT 'lastmile_productivity_report' AS report, status_date AS day FROM {{lastmile_productivity_report}}
    UNION ALL SELECT 'marketplace_daily_dashboard', grass_date FROM {{marketplace_daily_dashboard}}
    UNION ALL SELECT unnest(['driver_change_tags', 'driver_day_duplicate_flags']), status_date FROM driver_days
)
SELECT job_name, count(report) AS row_count, count(DISTINCT day) AS date_count,
       min(day) AS first_date, max(day) AS last_date
FROM unnest(['lastmile_productivity_report', 'marketplace_daily_dashboard', 'driver_change_tags',
             'driver_day_duplicate_flags']) AS jobs(job_name)
LEFT JOIN dated ON report = job_name
GROUP BY job_name
