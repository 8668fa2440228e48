-- The most complete roster row of each driver-day.
WITH dated AS (SELECT * FROM driver_days WHERE driver_id IS NOT NULL AND status_date IS NOT NULL)
SELECT *, count(*) OVER driver_day AS source_rows,
       concat_ws(',',
           IF(count(DISTINCT driver_name) OVER driver_day > 1, 'driver_name', NULL),
           IF(count(DISTINCT agency) OVER driver_day > 1, 'agency', NULL),
           IF(count(DISTINCT fms_vehicle_type) OVER driver_day > 1, 'fms_vehicle_type', NULL),
           IF(count(DISTINCT station_name) OVER driver_day > 1, 'station_name', NULL),
           IF(count(DISTINCT parcel_hub) OVER driver_day > 1, 'parcel_hub', NULL),
           IF(count(DISTINCT driver_status) OVER driver_day > 1, 'driver_status', NULL),
           IF(count(DISTINCT driver_group_name) OVER driver_day > 1, 'driver_group_name', NULL),
           IF(count(DISTINCT contract_type) OVER driver_day > 1, 'contract_type', NULL)) AS conflicts
FROM dated
WINDOW driver_day AS (PARTITION BY driver_id, status_date)
QUALIFY row_number() OVER (
    PARTITION BY driver_id, status_date
    ORDER BY list_count([driver_name, agency, fms_vehicle_type, station_name, parcel_hub, driver_status,
                         driver_group_name, contract_type]) DESC, dated
) = 1
