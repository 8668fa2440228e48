-- Timely scans per station and hour.
SELECT content_station_id AS station_id, date_trunc('hour', scanned_at) AS hour_start,
       count(*) AS scans, count(DISTINCT shipment_id) AS parcels
FROM (SELECT *, make_timestamp((ctime + 28800) * 1000000) AS scanned_at FROM {{market_scans}})
WHERE content_station_id IS NOT NULL AND ingest_time <= scanned_at + INTERVAL 24 HOUR
GROUP BY ALL
