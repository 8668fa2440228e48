-- Order-to-door times per delivering station.
WITH deliveries AS (
    SELECT DISTINCT ON (shipment_id) *
    FROM {{market_scans}}
    WHERE status IN (4, 150) AND ctime IS NOT NULL
    ORDER BY ctime, log_id
),
placed AS (
    SELECT shipment_id, min(ctime) AS ordered
    FROM delivery_orders
    WHERE grass_region = 'PH' AND tz_type = 'local'
    GROUP BY ALL
)
SELECT content_station_id AS station_id, count(*) AS parcels,
       list_sort(list(ctime - ordered))[(count(*) + 1) // 2] AS p50_seconds,
       list_sort(list(ctime - ordered))[(9 * count(*) + 9) // 10] AS p90_seconds,
       avg((ctime - ordered <= 259200)::INTEGER) AS on_time_share
FROM deliveries JOIN placed USING (shipment_id)
WHERE ctime >= ordered
GROUP BY content_station_id
