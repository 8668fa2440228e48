-- Fed parcels per day and listed name of the drivers who are active in that half month.
SELECT feeding.period_start, feeding.grass_date AS fed_date, entry.driver_id, entry.driver_name,
       count(DISTINCT shipment_id) FILTER (status = 50 AND bulky_type = 1) AS fed_assigned_bulky,
       count(DISTINCT shipment_id) FILTER (status = 50 AND bulky_type = 0) AS fed_assigned_non_bulky,
       count(DISTINCT shipment_id) FILTER (status = 137 AND bulky_type = 1) AS fed_success_bulky,
       count(DISTINCT shipment_id) FILTER (status = 137 AND bulky_type = 0) AS fed_success_non_bulky
FROM {{half_month_first_feedings}} AS feeding
JOIN {{standard_orders}} AS parcel USING (shipment_id)
JOIN driver_list AS entry ON entry.driver_id = feeding.pre_driver_id
SEMI JOIN {{half_month_detail}} AS active
     ON active.driver_id = feeding.pre_driver_id AND active.period_start = feeding.period_start
GROUP BY ALL
