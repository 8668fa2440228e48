-- Each change of a roster attribute.
WITH daily AS (
    SELECT driver_id, status_date, attribute, max(value) AS value
    FROM driver_days UNPIVOT (value FOR attribute IN (
        driver_name, agency, fms_vehicle_type, station_name, parcel_hub, driver_status, driver_group_name))
    WHERE driver_id IS NOT NULL AND status_date IS NOT NULL
    GROUP BY ALL
)
SELECT driver_id, status_date, attribute, lag(value) OVER days AS old_value, value AS new_value,
       lag(status_date) OVER days AS previous_date
FROM daily
WINDOW days AS (PARTITION BY driver_id, attribute ORDER BY status_date)
QUALIFY old_value <> new_value
