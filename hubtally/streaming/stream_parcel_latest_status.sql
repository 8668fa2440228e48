-- Each parcel's latest status and latest known station.
SELECT shipment_id, last(status ORDER BY ctime, log_id) AS status, max(ctime) AS status_time,
       last(content_station_id ORDER BY ctime, log_id) FILTER (content_station_id IS NOT NULL) AS station_id
FROM {{market_scans}}
WHERE shipment_id IS NOT NULL AND status IS NOT NULL AND ctime IS NOT NULL
GROUP BY shipment_id
