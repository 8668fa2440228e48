-- The figures by which drivers are clustered.
SELECT user_id AS driver_id, count(DISTINCT grass_date) AS active_days, count(*) / active_days AS scans_per_day,
       avg((status IN (50, 137))::INTEGER) AS feeding_share
FROM {{market_scans}}
WHERE user_id <> 0 AND status IN (2, 4, 50, 137, 149, 150)
GROUP BY user_id
