-- Handovers per feeder and rider.
SELECT feeder_id, rider_id, count(DISTINCT shipment_id) AS parcels, count(DISTINCT grass_date) AS active_days,
       min(grass_date) AS first_date, max(grass_date) AS last_date
FROM {{handovers}}
WHERE shipment_id IS NOT NULL
GROUP BY ALL
