-- The first reason why each fed parcel isn't credited in the productivity table.
WITH report AS {{lastmile_productivity_report}},
orders AS {{standard_orders}},
judged AS (
    SELECT grass_date, CASE
        WHEN pre_driver_id IS NULL THEN 'no_feeder'
        WHEN (shipment_id IN (SELECT shipment_id FROM orders)) IS NOT TRUE THEN 'no_order'
        WHEN shipment_id NOT IN (SELECT shipment_id FROM orders WHERE bulky_type IN (0, 1)) THEN 'no_size'
        WHEN NOT EXISTS (FROM report WHERE driver_id = pre_driver_id AND status_date = grass_date)
             THEN 'feeder_not_reported'
        WHEN EXISTS (FROM report WHERE driver_id = pre_driver_id AND status_date = grass_date AND driver_name >= '')
             THEN 'credited'
        ELSE 'unnamed_feeder' END AS outcome
    FROM {{first_feeding_records}}
    WHERE status = 137
)
SELECT grass_date, outcome, count(*) AS parcels FROM judged GROUP BY ALL
