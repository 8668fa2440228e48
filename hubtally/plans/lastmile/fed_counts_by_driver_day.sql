-- The fed counts of the default half month.
SELECT * EXCLUDE (period_start) FROM {{half_month_fed_counts}} WHERE period_start = DATE '2024-10-01'
