-- The figures that differ between the dashboards of two successive days.
SELECT grass_date, metric,
       max(value) FILTER (snapshot_date = DATE '2022-03-30') AS old_value,
       max(value) FILTER (snapshot_date = DATE '2022-03-31') AS new_value
FROM {{dashboard_by_snapshot}}
UNPIVOT (value FOR metric IN (daily_new_buyer, daily_buyer, daily_seller, daily_new_user, a1_user_count))
GROUP BY grass_date, metric
HAVING old_value IS DISTINCT FROM new_value
