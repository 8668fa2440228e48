-- Each driver entry's name, contract and vehicle as listed and as reports show them.
SELECT driver_id, entry.driver_name AS raw_name, entry.contract_type AS raw_contract,
       entry.fms_vehicle_type AS raw_vehicle,
       regexp_replace(regexp_replace(raw_name, '[\s\v][\s\v]+', ' ', 'g'), '^[\s\v]|[\s\v]$', ' ', 'g') AS driver_name,
       IF(raw_contract = 'Independent Contractor (IC)', raw_contract, 'Subcontractor (Agency)') AS contract_type,
       coalesce(MAP {'2WL': '2WH', '3WA': '3WL', '3WH': '3WC', '4WAUV': '4WH', '4WCV': '4WH', '4WL': '4WH',
                     'Tricycle': '3WC'}[raw_vehicle], raw_vehicle) AS fms_vehicle_type
FROM driver_list AS entry
