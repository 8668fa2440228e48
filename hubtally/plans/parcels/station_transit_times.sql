-- The durations of moves between stations.
SELECT from_station_id, to_station_id, count(*) AS moves, min(duration) AS min_seconds,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds, max(duration) AS max_seconds
FROM (
    SELECT content_station_id AS from_station_id, lead(content_station_id) OVER journey AS to_station_id,
           lead(ctime) OVER journey - ctime AS duration
    FROM {{market_scans}}
    WHERE shipment_id IS NOT NULL AND content_station_id IS NOT NULL AND ctime IS NOT NULL
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY ctime, log_id)
)
WHERE from_station_id <> to_station_id
GROUP BY from_station_id, to_station_id
