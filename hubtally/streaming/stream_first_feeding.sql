-- The earliest feeding record per day, parcel and status.
SELECT DISTINCT ON (grass_date, shipment_id, status) grass_date, shipment_id, status, log_id, ctime,
       feeder_id AS pre_driver_id
FROM {{scan_payloads}}
WHERE grass_region = 'PH' AND tz_type = 'local' AND shipment_id IS NOT NULL AND ctime IS NOT NULL
ORDER BY ctime, log_id
