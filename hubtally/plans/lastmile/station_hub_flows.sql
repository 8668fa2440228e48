-- Delivered parcels per delivering station and destination hub.
SELECT station_id, parcel_hub_id,
       (SELECT min(hub) FROM station_lookup AS line WHERE line.station_id = flow.station_id) AS station_name,
       (SELECT min(hub) FROM station_lookup AS line WHERE line.station_id = flow.parcel_hub_id) AS parcel_hub,
       (station_id <> parcel_hub_id)::INTEGER AS is_cross_hub, parcels
FROM (
    SELECT content_station_id AS station_id, dest_station_id AS parcel_hub_id, count(DISTINCT shipment_id) AS parcels
    FROM {{market_scans}} JOIN {{standard_orders}} USING (shipment_id)
    WHERE status IN (4, 150) AND content_station_id IS NOT NULL
    GROUP BY ALL
) AS flow
