-- Delivered parcels and delivering drivers per day at four levels of geography.
SELECT grass_date, level,
       IF(depth >= 1, place.region_gen, NULL) AS region_gen, IF(depth >= 2, place.subregion, NULL) AS subregion,
       IF(depth = 3, content_station_id, NULL) AS station_id,
       count(DISTINCT shipment_id) AS parcels, count(DISTINCT nullif(user_id, 0)) AS drivers
FROM (
    SELECT *, unnest(['total', 'region', 'subregion', 'station']) AS level, unnest(range(4)) AS depth
    FROM {{market_scans}}
    WHERE status IN (4, 150) AND content_station_id IS NOT NULL
)
LEFT JOIN station_lookup AS place ON place.station_id = content_station_id
GROUP BY ALL
