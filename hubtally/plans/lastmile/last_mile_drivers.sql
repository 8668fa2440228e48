-- The driver entries whose vehicle is known and is neither a line-haul truck nor a desk role.
SELECT *
FROM driver_list
WHERE fms_vehicle_type NOT IN (
    '6WF', '6WH', '8WH', '10WH', 'Backroom', 'default', 'Inhouse Checkers (Big Sellers)', 'Operator'
)
