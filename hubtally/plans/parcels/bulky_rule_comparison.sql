-- Parcels per hub and verdict of the three rules.
SELECT dest_station_id, (chargeable_weight > 3999)::INTEGER AS bulky_now,
       (chargeable_weight > 4999)::INTEGER AS bulky_before,
       bulky_type AS bulky_stored, count(DISTINCT shipment_id) AS parcels
FROM {{standard_orders}}
GROUP BY ALL
