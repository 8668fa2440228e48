-- The driver list as reports show it.
SELECT * EXCLUDE (raw_contract, raw_vehicle) FROM {{driver_classes}}
