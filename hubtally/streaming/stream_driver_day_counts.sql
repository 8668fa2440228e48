-- Assigned and delivered parcels per driver and day.
SELECT grass_date AS status_date, user_id AS driver_id,
       count(DISTINCT shipment_id) FILTER (status IN (2, 149) AND is_bulky) AS delivered_assigned_bulky,
       count(DISTINCT shipment_id) FILTER (status IN (2, 149) AND NOT is_bulky) AS delivered_assigned_non_bulky,
       count(DISTINCT shipment_id) FILTER (status IN (4, 150) AND is_bulky) AS delivered_success_bulky,
       count(DISTINCT shipment_id) FILTER (status IN (4, 150) AND NOT is_bulky) AS delivered_success_non_bulky
FROM {{market_scans}}
JOIN (SELECT shipment_id, chargeable_weight > 3999 AS is_bulky FROM {{standard_orders}}) USING (shipment_id)
WHERE status IN (2, 4, 149, 150) AND user_id <> 0
GROUP BY ALL
