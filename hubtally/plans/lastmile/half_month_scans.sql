-- The delivery and feeding scans of known users, each half month standing alone.
SELECT period_start, log_id, grass_date AS status_date, shipment_id, operator_id AS driver_id, status,
       content_station_id AS station_id
FROM (
    SELECT *, bool_or(length(operator) > 0) OVER (PARTITION BY period_start, user_id) AS is_known
    FROM {{scan_operators}} JOIN {{half_month_days}} USING (grass_date)
)
WHERE is_known AND user_id IS NOT NULL AND station_id IS NOT NULL
  AND grass_region = 'PH' AND tz_type = 'local' AND status IN (2, 4, 50, 137, 149, 150)
