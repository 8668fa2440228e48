-- The number of changes per driver name that has any.
SELECT driver_name, sum(is_driver_id_change)::BIGINT AS driver_id_changes,
       sum(is_agency_transfer)::BIGINT AS agency_changes,
       sum(is_fms_vehicle_type_change)::BIGINT AS fms_vehicle_type_changes,
       sum(is_station_change)::BIGINT AS station_name_changes,
       sum(is_parcel_hub_change)::BIGINT AS parcel_hub_changes,
       sum(is_driver_status_change)::BIGINT AS driver_status_changes,
       sum(is_driver_group_name_change)::BIGINT AS driver_group_name_changes,
       max(status_date) AS last_change_date
FROM {{driver_change_tags}}
WHERE driver_name IS NOT NULL AND greatest(*COLUMNS('^is_.*_(change|transfer)$')) = 1
GROUP BY driver_name
