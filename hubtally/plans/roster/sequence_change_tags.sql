-- Previous values and change flags per driver name, over a relation `sequenced` whose `position` gives the order.
WITH paired AS (SELECT *, lag(sequenced) OVER (PARTITION BY driver_name ORDER BY position) AS earlier FROM sequenced),
compared AS (
    SELECT * EXCLUDE (position, earlier),
           earlier.driver_id AS prev_driver_id, earlier.agency AS prev_agency,
           earlier.fms_vehicle_type AS prev_fms_vehicle_type, earlier.station_name AS prev_station_name,
           earlier.parcel_hub AS prev_parcel_hub, earlier.driver_status AS prev_driver_status,
           earlier.driver_name AS prev_driver_name, earlier.driver_group_name AS prev_driver_group_name,
           IF(earlier.driver_id <> driver_id, 1, 0) AS is_driver_id_change,
           IF(earlier.agency <> agency, 1, 0) AS is_agency_transfer,
           IF(earlier.fms_vehicle_type <> fms_vehicle_type, 1, 0) AS is_fms_vehicle_type_change,
           IF(earlier.station_name <> station_name, 1, 0) AS is_station_change,
           IF(earlier.parcel_hub <> parcel_hub, 1, 0) AS is_parcel_hub_change,
           IF(earlier.driver_status <> driver_status, 1, 0) AS is_driver_status_change,
           0 AS is_driver_name_change,
           IF(earlier.driver_group_name <> driver_group_name, 1, 0) AS is_driver_group_name_change
    FROM paired
)
SELECT *, IF(driver_name IS NULL, 0, max(COLUMNS('^is_.*_(?:change|transfer)$')) OVER namesakes) AS "\0_all"
FROM compared
WINDOW namesakes AS (PARTITION BY driver_name)
