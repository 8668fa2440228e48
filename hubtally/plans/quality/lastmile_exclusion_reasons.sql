-- The first rule that keeps each delivery scan out of the productivity table.
WITH period AS (
    SELECT DISTINCT *
    FROM {{scan_operators}} JOIN {{half_month_days}} USING (grass_date)
    WHERE period_start = DATE '2024-10-01'
),
judged AS (
    SELECT grass_date, CASE
        WHEN (grass_region = 'PH' AND tz_type = 'local') IS NOT TRUE THEN 'other_market'
        WHEN (user_id IN (SELECT user_id FROM period WHERE length(operator) > 0)) IS NOT TRUE THEN 'unknown_user'
        WHEN content_station_id IS NULL THEN 'no_station'
        WHEN (shipment_id IN (SELECT shipment_id FROM {{standard_orders}})) IS NOT TRUE THEN 'no_order'
        WHEN (operator_id IN (SELECT driver_id FROM driver_list)) IS NOT TRUE THEN 'no_driver'
        WHEN (operator_id IN (SELECT driver_id FROM {{last_mile_drivers}})) IS NOT TRUE THEN 'excluded_vehicle'
        WHEN NOT EXISTS (SELECT 1 FROM {{lastmile_scan_detail}}
                         WHERE driver_id = period.operator_id AND status_date = period.grass_date
                           AND agency <> 'In-House Fleet')
             THEN 'excluded_agency'
        ELSE 'reported' END AS outcome
    FROM period
    WHERE status IN (4, 150)
)
SELECT grass_date, outcome, count(*) AS scans FROM judged GROUP BY ALL
