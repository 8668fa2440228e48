-- The productivity table of every half month.
WITH tidied AS (
    SELECT detail.* REPLACE (shown.driver_name AS driver_name, shown.contract_type AS contract_type,
                             shown.fms_vehicle_type AS fms_vehicle_type),
           fed.fed_assigned_bulky, fed.fed_assigned_non_bulky, fed.fed_success_bulky, fed.fed_success_non_bulky
    FROM {{half_month_detail}} AS detail
    JOIN (SELECT DISTINCT * FROM {{driver_classes}}) AS shown
      ON shown.driver_id = detail.driver_id
     AND shown.raw_name IS NOT DISTINCT FROM detail.driver_name
     AND shown.raw_contract IS NOT DISTINCT FROM detail.contract_type
     AND shown.raw_vehicle = detail.fms_vehicle_type
    LEFT JOIN {{half_month_fed_counts}} AS fed
      ON fed.fed_date = detail.status_date AND fed.driver_id = detail.driver_id AND fed.driver_name = detail.driver_name
)
SELECT period_start, status_date, driver_id, driver_name, agency, station_id, station_name, parcel_hub_id, parcel_hub,
       driver_group_name, contract_type, driver_status, fms_vehicle_type, driver_region, driver_subregion,
       count(DISTINCT shipment_id) FILTER (status IN (2, 149) AND bulky_type = 1) AS delivered_assigned_bulky,
       count(DISTINCT shipment_id) FILTER (status IN (2, 149) AND bulky_type = 0) AS delivered_assigned_non_bulky,
       count(DISTINCT shipment_id) FILTER (status IN (4, 150) AND bulky_type = 1) AS delivered_success_bulky,
       count(DISTINCT shipment_id) FILTER (status IN (4, 150) AND bulky_type = 0) AS delivered_success_non_bulky,
       coalesce(COLUMNS('^fed_'), 0),
       -- The reserved counts.
       0 AS rts_assigned_bulky, 0 AS rts_assigned_non_bulky, 0 AS rts_success_bulky, 0 AS rts_success_non_bulky,
       0 AS pick_up_from_seller_assigned_bulky, 0 AS pick_up_from_seller_assigned_non_bulky,
       0 AS pick_up_from_seller_success_bulky, 0 AS pick_up_from_seller_success_non_bulky,
       0 AS pick_up_from_buyer_assigned_bulky, 0 AS pick_up_from_buyer_assigned_non_bulky,
       0 AS pick_up_from_buyer_success_bulky, 0 AS pick_up_from_buyer_success_non_bulky,
       0 AS ros_assigned_bulky, 0 AS ros_assigned_non_bulky, 0 AS ros_success_bulky, 0 AS ros_success_non_bulky
FROM tidied
WHERE agency <> 'In-House Fleet'
GROUP BY ALL
