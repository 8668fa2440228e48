-- Failed attempts per week, station and stated reason.
SELECT date_trunc('week', grass_date)::DATE AS week_start, content_station_id AS station_id,
       nullif(trim(IF(json_valid(content), content, NULL) ->> '$.reason', ' '), '') AS reason,
       count(*) AS attempts, count(DISTINCT shipment_id) AS parcels
FROM {{market_scans}}
WHERE status = 5
GROUP BY ALL
