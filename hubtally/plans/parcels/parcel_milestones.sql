-- One row per parcel.
SELECT shipment_id, min(ctime) AS first_scan_time, min(ctime) FILTER (status = 1) AS hub_arrival_time,
       min(ctime) FILTER (status = 137) AS fed_time, min(ctime) FILTER (status IN (2, 149)) AS assigned_time,
       min(ctime) FILTER (status IN (4, 150)) AS delivered_time, min(ctime) FILTER (status = 10) AS returned_time,
       count(*) AS scans, count(*) FILTER (status = 5) AS failed_attempts,
       count(DISTINCT content_station_id) AS stations,
       CASE WHEN bool_or(status IN (4, 150)) THEN 'delivered' WHEN bool_or(status = 10) THEN 'returned'
            ELSE 'open' END AS state
FROM {{market_scans}}
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
