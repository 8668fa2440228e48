-- Delivered parcels with several detail rows.
SELECT shipment_id, count(*) AS detail_rows, count(DISTINCT [status_date]) AS dates,
       count(DISTINCT [driver_id]) AS drivers,
       count(DISTINCT [driver_name]) AS driver_names, count(DISTINCT [agency]) AS agencies,
       count(DISTINCT (station_id, station_name)) AS stations,
       count(DISTINCT (parcel_hub_id, parcel_hub)) AS parcel_hubs,
       count(DISTINCT [bulky_type]) AS bulky_types
FROM {{lastmile_scan_detail}}
WHERE status IN (4, 150)
GROUP BY shipment_id
HAVING count(*) > 1
