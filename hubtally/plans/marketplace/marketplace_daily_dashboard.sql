-- The dashboard as of the default date.
SELECT * EXCLUDE (snapshot_date) FROM {{dashboard_by_snapshot}} WHERE snapshot_date = DATE '2022-03-31'
