-- The completed feedings between two different drivers.
SELECT *
FROM {{scan_payloads}}
WHERE grass_region = 'PH' AND tz_type = 'local' AND status = 137 AND feeder_id > 0 AND rider_id > 0
  AND feeder_id <> rider_id
