-- The parcels that the failure model scores, with their label and split.
SELECT shipment_id, bool_or(status = 5)::INTEGER AS failed,
       (min(grass_date) FILTER (status IN (2, 149)) >= DATE '2024-10-16')::INTEGER AS is_test
FROM {{market_scans}}
WHERE shipment_id IN (SELECT shipment_id FROM delivery_orders WHERE grass_region = 'PH' AND tz_type = 'local')
GROUP BY shipment_id
HAVING bool_or(status IN (2, 149)) AND bool_or(status IN (4, 5, 150))
