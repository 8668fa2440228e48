-- One row per driver-day of the productivity table, each parcel sized by its latest order version.
WITH latest AS (
    SELECT shipment_id, chargeable_weight > 3999 AS is_heavy, bulky_type AS stored_flag
    FROM {{standard_orders}}
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY mtime DESC, dest_station_id DESC, chargeable_weight DESC, bulky_type DESC
    ) = 1
), delivered AS (
    SELECT status_date, driver_id, max(agency) AS agency, count(driver_name) > 0 AS is_named,
           count(DISTINCT shipment_id) FILTER (status IN (2, 149) AND is_heavy) AS delivered_assigned_bulky,
           count(DISTINCT shipment_id) FILTER (status IN (2, 149) AND NOT is_heavy) AS delivered_assigned_non_bulky,
           count(DISTINCT shipment_id) FILTER (status IN (4, 150) AND is_heavy) AS delivered_success_bulky,
           count(DISTINCT shipment_id) FILTER (status IN (4, 150) AND NOT is_heavy) AS delivered_success_non_bulky
    FROM {{lastmile_scan_detail}} JOIN latest USING (shipment_id)
    WHERE agency <> 'In-House Fleet'
    GROUP BY ALL
), fed AS (
    SELECT grass_date AS status_date, pre_driver_id AS driver_id, true AS is_named,
           count(*) FILTER (status = 50 AND stored_flag = 1) AS fed_assigned_bulky,
           count(*) FILTER (status = 50 AND stored_flag = 0) AS fed_assigned_non_bulky,
           count(*) FILTER (status = 137 AND stored_flag = 1) AS fed_success_bulky,
           count(*) FILTER (status = 137 AND stored_flag = 0) AS fed_success_non_bulky
    FROM {{first_feeding_records}} JOIN latest USING (shipment_id)
    GROUP BY ALL
)
SELECT delivered.* EXCLUDE (is_named), coalesce(COLUMNS('^fed_'), 0)
FROM delivered LEFT JOIN fed USING (status_date, driver_id, is_named)
