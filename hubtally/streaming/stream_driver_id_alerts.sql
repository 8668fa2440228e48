-- Every id of a name but its first.
SELECT driver_name, driver_id, min(status_date) AS first_date,
       lag(driver_id) OVER (PARTITION BY driver_name ORDER BY min(status_date), driver_id) AS prev_driver_id
FROM driver_days
WHERE driver_id IS NOT NULL AND status_date IS NOT NULL AND driver_name NOT IN ('', 'N/A')
GROUP BY driver_name, driver_id
QUALIFY prev_driver_id IS NOT NULL
