-- The productivity table's attributes with duplicate and change flags.
WITH sequenced AS (
    SELECT *, (count(*) OVER (PARTITION BY driver_id, status_date) > 1)::INTEGER AS is_duplicate,
           row_number() OVER (ORDER BY attributes) AS position
    FROM (
        SELECT status_date, driver_id, driver_name, agency, station_id, station_name, parcel_hub_id, parcel_hub,
               driver_group_name, contract_type, driver_status, fms_vehicle_type, driver_region, driver_subregion
        FROM {{lastmile_productivity_report}}
    ) AS attributes
)
SELECT COLUMNS(lambda name: NOT starts_with(name, 'prev_')) FROM {{sequence_change_tags}}
