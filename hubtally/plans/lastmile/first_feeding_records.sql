-- The first feeding records of the default half month.
SELECT * EXCLUDE (period_start) FROM {{half_month_first_feedings}} WHERE period_start = DATE '2024-10-01'
