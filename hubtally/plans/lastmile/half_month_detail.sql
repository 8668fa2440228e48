-- The scan detail of every half month.
SELECT DISTINCT
       scan.period_start, scan.status_date, scan.driver_id, entry.driver_name,
       IF(history.valid_from IS NULL, trim(entry.agency, ' '), history.agency) AS agency,
       scan.station_id, own.hub AS station_name, parcel.dest_station_id AS parcel_hub_id, destination.hub AS parcel_hub,
       entry.driver_group_name, entry.contract_type, entry.driver_status, entry.fms_vehicle_type,
       own.region_gen AS driver_region, own.subregion AS driver_subregion,
       scan.shipment_id, scan.status, parcel.bulky_type
FROM {{half_month_scans}} AS scan
JOIN (
    SELECT DISTINCT shipment_id, dest_station_id, (chargeable_weight > 3999)::INTEGER AS bulky_type
    FROM {{standard_orders}}
) AS parcel ON parcel.shipment_id = scan.shipment_id
JOIN {{last_mile_drivers}} AS entry ON entry.driver_id = scan.driver_id
LEFT JOIN station_lookup AS own ON own.station_id = scan.station_id
LEFT JOIN station_lookup AS destination ON destination.station_id = parcel.dest_station_id
ASOF LEFT JOIN {{agency_history_merge}} AS history
     ON history.driver_id = scan.driver_id AND scan.status_date >= history.valid_from
