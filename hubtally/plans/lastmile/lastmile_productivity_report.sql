-- The productivity table of the default half month.
SELECT * EXCLUDE (period_start) FROM {{lastmile_half_month_backfill}} WHERE period_start = DATE '2024-10-01'
