-- The driver scans of the default half month.
SELECT * EXCLUDE (period_start) FROM {{half_month_scans}} WHERE period_start = DATE '2024-10-01'
