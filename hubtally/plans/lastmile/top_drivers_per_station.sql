-- The three best places of each station and week.
SELECT *, (rank() OVER (PARTITION BY week_start, station_id ORDER BY delivered DESC))::INTEGER AS place,
       delivered / sum(delivered) OVER (PARTITION BY week_start, station_id) AS share
FROM (
    SELECT date_trunc('week', grass_date)::DATE AS week_start, content_station_id AS station_id, user_id AS driver_id,
           count(DISTINCT shipment_id) AS delivered
    FROM {{market_scans}}
    WHERE status IN (4, 150) AND user_id <> 0 AND shipment_id IS NOT NULL AND content_station_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
