-- The earliest feeding record per day, parcel and status, for every half month.
SELECT period_start, grass_date, shipment_id, status,
       make_timestamp((ctime + 28800) * 1000000) AS first_feeding_time,
       IF(ctime IS NULL, NULL, feeder_id) AS pre_driver_id
FROM {{scan_payloads}} JOIN {{half_month_days}} USING (grass_date)
WHERE grass_region = 'PH' AND tz_type = 'local'
QUALIFY row_number() OVER (PARTITION BY grass_date, shipment_id, status ORDER BY ctime NULLS LAST, log_id) = 1
