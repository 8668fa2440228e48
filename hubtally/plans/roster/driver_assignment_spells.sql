-- Each driver's runs of roster dates with the same agency, station and vehicle.
WITH daily AS (
    SELECT DISTINCT ON (driver_id, status_date) *, [agency, station_name, fms_vehicle_type] AS post
    FROM driver_days
    WHERE driver_id IS NOT NULL AND status_date IS NOT NULL
    ORDER BY agency, station_name, fms_vehicle_type
),
marked AS (
    SELECT *, post IS DISTINCT FROM lag(post) OVER (PARTITION BY driver_id ORDER BY status_date) AS is_new
    FROM daily
),
numbered AS (
    SELECT *, (sum(is_new::INTEGER) OVER (PARTITION BY driver_id ORDER BY status_date))::INTEGER AS spell_no
    FROM marked
)
SELECT driver_id, spell_no, agency, station_name, fms_vehicle_type,
       min(status_date) AS first_date, max(status_date) AS last_date, count(*) AS roster_days
FROM numbered
GROUP BY ALL
